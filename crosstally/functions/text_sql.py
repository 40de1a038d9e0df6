"""DuckDB SQL versions of the text, date and branch rules, used by the jobs' ``*_sql`` statements.

They are deliberately independent of the Spark expressions and share no constants with them.
"""


def normalize_text(expr: str) -> str:
    return f"upper(rtrim({expr}, ' '))"


def normalize_columns(*names: str) -> str:
    return ", ".join(
        f"{normalize_text(name)} AS {name.rpartition('.')[2]}" for name in names
    )


def same(left: str, right: str) -> str:
    return f"{normalize_text(left)} = {normalize_text(right)}"


def blank(expr: str) -> str:
    return f"(rtrim({expr}, ' ') = '')"


def parse_int(expr: str) -> str:
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), try_cast({expr} AS INT), NULL)"


def parse_int_or_zero(expr: str) -> str:
    return f"CASE WHEN {blank(expr)} THEN 0 ELSE {parse_int(expr)} END"


def day(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{8}} *') AND {expr} >= '0001' "
        f"THEN try_strptime(left({expr}, 8), '%Y%m%d')::DATE END"
    )


def parse_date_or_default(expr: str) -> str:
    return f"CASE WHEN {blank(expr)} THEN DATE '1900-01-01' ELSE {day(expr)} END"


def month(expr: str) -> str:
    return f"date_trunc('month', {expr})::DATE"


def decode_latin1(expr: str) -> str:
    hex_bytes = f"regexp_extract_all(hex({expr}), '..')"
    characters = f"list_transform({hex_bytes}, lambda h: chr(('0x' || h)::INT))"
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string({characters}, ''), '') END"


def parse_branch_number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]+ *') THEN try_cast({expr} AS INT) END"


def erp_branch(expr: str) -> str:
    return f"""CASE {parse_branch_number(expr)}
        WHEN 210 THEN '0102' WHEN 220 THEN '0103' WHEN 280 THEN '0104' WHEN 510 THEN '0105'
        ELSE {expr} END"""


def branch_label(expr: str) -> str:
    number = parse_branch_number(expr)
    return f"""CASE
        WHEN {number} IN (102, 210) THEN '0102 - NORTE'
        WHEN {number} IN (103, 220) THEN '0103 - SUL'
        WHEN {number} IN (104, 280) THEN '0104 - LESTE'
        WHEN {number} IN (105, 510) THEN '0105 - OESTE'
        ELSE {expr} END"""


# DuckDB accepts trailing commas, NaN and Infinity in JSON, so reject them outside string literals.
VALID_PAYLOAD = r"""json_valid(payload) AND NOT regexp_matches(
    regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[\]}]|nan|inf', 'i')"""


def extract_json_string(field: str) -> str:
    return f"""CASE WHEN {VALID_PAYLOAD} THEN
        CASE WHEN json_type(payload, '$.{field}') = 'VARCHAR' THEN payload ->> '$.{field}' END
        END"""


IMPORT_TIME = f"""CASE WHEN regexp_full_match(imported_at, '([01][0-9]|2[0-3]):[0-5][0-9] *')
    THEN {day("imported_on")} + try_cast(left(imported_at, 5) || ':00' AS TIME) END"""

STANDING = f"{blank('deleted')} AND {blank('reversed')}"
