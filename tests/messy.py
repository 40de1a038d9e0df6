"""Generate a small synthetic test extract that is far dirtier than real data.

Values are sampled from short lists, so keys collide and repeat. Only the invariants that the jobs
may rely on are preserved: IDs are never null, and rows with the same ID are exact duplicates.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

from tests.support import movement

# The second date is New York's DST transition, when clocks jump from 02:00 to 03:00.
SAMPLE_DATES = [
    datetime(2023, *day)
    for day in [(2, 10), (3, 12), (3, 31), (8, 1), (8, 31), (10, 3)]
]
BRANCHES = {"220": "0103", "210": "0102", "730": "0109"}
ERP_CODES = {
    "C1060": "E1",
    "AÇÉM": "E2",
    "P3": "E3",
    "BOI": "E4",
    "VACA": "E5",
    "80": "E8",
    "90": "E9",
}
INVALID_DATE_STRINGS = [
    "",
    "        ",
    "20230231",
    "14/06/23",
    "2023081",
    "2023080X",
    "20230801\n",
    "00000101",
]
MALFORMED_NUMBER_STRINGS = [
    "",
    "  ",
    "1A",
    "+1",
    "-1",
    " 2 ",
    "1.0",
    "99999999999",
    "1\n",
    "\t1",
    "١",
]
BLOCKING_OBSERVATION = "ORIGEM.PLEA001"

# Deliberately malformed or unusual JSON payloads.
EDGE_CASE_PAYLOADS = [
    "",
    "  ",
    "null",
    "{}",
    '"text"',
    '[{"doc":"D1"}]',
    '{"doc":"D1","lines":[{"item":1,',
    '{"doc":"D1"} trailing',
    '{"doc":"D1"}]',
    '{"doc":"D1"},{"doc":"D2"}',
    '{"doc":"D1",}',
    "{'doc':'D1'}",
    '{"doc":7,"date":20231027,"lines":{"item":1}}',
    '{"doc":"  ","date":"20230231","lines":[]}',
    '{"doc":null,"lines":null}',
    '{"DOC":"D1","note":{"doc":"D2"}}',
    ' {"doc":"d\\u00e7 ","lines":[7,null,{"item":"2","sub":1.5,"product":80,"qty":1.0005}]}\n',
    '{"lines":[{"item":99999999999,"qty":1e2},{"qty":"x"},{"qty":-2.4445},{"qty":1e30}]}',
]


class _MessyDataGenerator(random.Random):
    def mostly(self, default, *alternatives, share: float = 0.1):
        return self.choice(alternatives) if self.random() < share else default

    def smudged(self, row: dict, *excluded_columns: str) -> dict:
        """Return a copy of the row with random values nulled, space-padded or lowercased."""

        def add_noise(value):
            if isinstance(value, str):
                value = self.mostly(value, value + "  ", value.lower(), share=0.2)
                value = self.mostly(value, " " + value, share=0.01)
            return self.mostly(value, None, share=0.02)

        return {
            name: value if name in excluded_columns else add_noise(value)
            for name, value in row.items()
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 20)
        self.shuffle(rows)
        return rows

    def day_text(self, day: datetime) -> str:
        day += timedelta(days=self.mostly(0, -6, -1, 1, 5))
        return self.mostly(
            f"{day:%Y%m%d}", "19000101", *INVALID_DATE_STRINGS, share=0.06
        )


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _MessyDataGenerator(seed)
    tables = _build_master_data()
    postings = []
    for direction, doc_numbers in (
        ("inbound", range(0, 150)),
        ("outbound", range(140, 220)),
    ):
        headers, items = _documents(rng, direction, doc_numbers, postings)
        tables |= {
            f"{direction}_headers": rng.repeated(headers),
            f"{direction}_items": rng.repeated(items),
        }
    rng.shuffle(postings)
    ledger = [
        {**row, "record_id": record_id}
        for record_id, row in enumerate(postings, start=1)
    ]
    tables |= {
        "stock_ledger": rng.repeated(
            [rng.smudged(r, "record_id", "deleted_id") for r in ledger]
        ),
        "production_orders": [
            _generate_order(rng, record_id) for record_id in range(300)
        ],
        "integration_queue": [
            _generate_message(rng, record_id) for record_id in range(900)
        ],
        "repair_replies": rng.repeated([_generate_response(rng) for _ in range(500)]),
    }
    return tables | {
        "registered_events": rng.repeated(
            [_generate_event(rng, event_id) for event_id in range(200)]
        ),
        "correction_log": rng.repeated(_generate_correction_log(rng, tables)),
    }


def _build_master_data() -> dict[str, list[dict]]:
    mappings = [(legacy.lower() + " ", code, " ") for legacy, code in ERP_CODES.items()]
    mappings += [
        ("P3", "E33", ""),
        ("ACEM", "E0", ""),
        ("GONE", "E6", "*"),
        ("GONE", "E7", None),
    ]
    mappings += [
        ("NAMELESS", None, ""),
        (None, "E1", ""),
        ("", "E1", ""),
        ("  ", "E2", ""),
    ]
    movement_types = [
        ("T817", "S", "ABT0103"),
        ("T410", "N", "abt0104 "),
        ("T530", "S", "PCP0301"),
    ]
    movement_types += [
        ("t530 ", "S", "PCP0302"),
        ("T230", "s ", "VDA0203"),
        ("T121", None, "CPA0101"),
    ]
    product_refs = [
        ("BOI", "m"),
        ("VACA", "F "),
        ("vaca", "F"),
        ("P3", "M"),
        ("P3", "F"),
        ("C1060", None),
    ]
    products = [
        ("BOI", "Boi"),
        ("açém", "Açém "),
        ("C1060", None),
        ("P3", "três"),
        ("p3", "3"),
    ]
    return {
        "product_map": [
            dict(zip(("record_id", "legacy", "erp_code", "deleted"), (record_id, *row)))
            for record_id, row in enumerate(mappings)
        ],
        "movement_types": [
            dict(zip(("mv_type", "integrates", "profile"), row))
            for row in movement_types
        ],
        "product_refs": [dict(zip(("product", "sex"), row)) for row in product_refs],
        "products": [dict(zip(("product", "description"), row)) for row in products],
    }


def _documents(
    rng: _MessyDataGenerator, direction: str, doc_numbers: range, postings: list[dict]
) -> tuple[list, list]:
    headers, items = [], []
    keys = [f"D{number}" for number in doc_numbers]
    for key in [*keys, keys[0].lower(), keys[1] + " ", " " + keys[2], "", "A-1"]:
        is_slaughter = direction == "inbound" and rng.random() < 0.5
        day = rng.mostly(rng.choice(SAMPLE_DATES), SAMPLE_DATES[-1], share=0.3)
        timestamp = day + timedelta(hours=rng.mostly(0, 2, 10))
        branch = rng.mostly(
            rng.choice(["220", "220", "210"]), "0220", "0103", "730", "n/d", ""
        )
        mv_type = (
            "T817"
            if is_slaughter
            else rng.mostly("T410", "T530", "T230", "T121", "T0", share=0.2)
        )
        header = {
            "doc_key": key,
            "mv_type": mv_type,
            "branch": branch,
            "doc_no": rng.choice("ab"),
        }
        if rng.random() < 0.97:
            headers.append(
                rng.smudged(
                    {**header, "stock_date": timestamp, "moved_on": timestamp},
                    "doc_key",
                )
            )
        for item_no in range(rng.mostly(1, 0), rng.choice([1, 3, 4, 5, 5])):
            order_id = rng.mostly(
                f"O{rng.randrange(600)}", "", "STANDING", "D1", share=0.2
            )
            for sub_item in [0, 1] if is_slaughter else rng.mostly([0], [0, 1], [0, 0]):
                product = rng.mostly(
                    rng.choice(["C1060", "AÇÉM"]), "P3", "GONE", "NAMELESS", ""
                )
                if is_slaughter and sub_item == 0:
                    product = rng.mostly("BOI", "VACA", "P3")
                quantities = {
                    "qty_pri": rng.mostly(10, 0, -3, "2.5"),
                    "qty_aux": rng.mostly(2, 0),
                }
                item = {
                    "item_no": item_no,
                    "sub_item": sub_item,
                    "product": product,
                    **quantities,
                }
                key_variant = rng.mostly(key, key.lower(), key + " ")
                items.append(rng.smudged({"doc_key": key_variant, **item}, "doc_key"))
                for _ in range(rng.mostly(1, 0, 2, 3, share=0.25)):
                    postings.append(
                        _generate_posting(rng, direction, header, day, item, order_id)
                    )
    return headers, items


def _generate_posting(
    rng: _MessyDataGenerator,
    direction: str,
    header: dict,
    day: datetime,
    item: dict,
    order_id: str,
) -> dict:
    noise = Decimal(
        rng.mostly("0", "0.00004", "0.00005", "0.0004", "-0.0005", "1", share=0.2)
    )
    row = movement(
        0,
        rng.mostly(header["doc_key"], "", "", None, "LOST", share=0.2),
        branch=rng.mostly(
            BRANCHES.get(header["branch"].lstrip("0"), header["branch"]), "0102"
        ),
        product=rng.mostly(
            ERP_CODES.get(item["product"], "E6"), "E1", "E2", "E3", "E4", "E7", ""
        ),
        mv_code=rng.mostly(
            "010" if direction == "inbound" else "501", "999", "498", "998", "002"
        ),
        issued_on=rng.day_text(day),
        qty=Decimal(item["qty_pri"]) + noise,
        qty_aux=rng.mostly(item["qty_aux"], 5),
        unit=rng.choice(["KG", "CB", " "]),
        pair_key=rng.mostly(" ", header["doc_key"], None),
        item_txt=rng.mostly(
            f"{item['item_no']:04}", str(item["item_no"]), *MALFORMED_NUMBER_STRINGS
        ),
        order_id=rng.mostly(order_id, f"O{rng.randrange(600)}", share=0.2),
        reversed=rng.mostly(" ", "S", "N", share=0.06),
        observation=rng.mostly(
            " ",
            BLOCKING_OBSERVATION,
            BLOCKING_OBSERVATION,
            BLOCKING_OBSERVATION,
            BLOCKING_OBSERVATION + "X",
            "\t",
            share=0.2,
        ),
        deleted=rng.mostly(" ", "*", "?", share=0.04),
        inserted_at=day
        + timedelta(minutes=30 * rng.randrange(9), days=rng.mostly(0, -1, 35)),
    )
    if header["mv_type"] == "T817":
        mv_class = rng.choice(["PR0", "PR1"] if item["sub_item"] else ["RE0", "RE1"])
        row["mv_class"] = rng.mostly(mv_class, "DE0", "R", share=0.04)
        row["pair_key"] = (
            f"{header['doc_key'].rstrip()}-{rng.mostly(item['item_no'], '', 9)}"
        )
    return row


def _generate_order(rng: _MessyDataGenerator, record_id: int) -> dict:
    row = {
        "record_id": record_id,
        "order_id": rng.mostly(f"O{rng.randrange(600)}", ""),
        "branch": rng.choice(["0102", "0103"]),
        "product": rng.mostly("E1", "MANUTENCAO"),
        "issued_on": rng.day_text(rng.choice(SAMPLE_DATES)),
        "planned_end": rng.choice(["", "   ", "20230901", None]),
        "actual_end": rng.choice(["", "   ", "0", "20230901"]),
        "doc_key": f"D{rng.randrange(220)}",
        "deleted": rng.mostly(" ", "*"),
    }
    return rng.smudged(row, "record_id")


def _generate_message(rng: _MessyDataGenerator, record_id: int) -> dict:
    base_time = rng.choice([datetime(2023, 10, 27, 10), rng.choice(SAMPLE_DATES)])
    arrival_time = base_time + timedelta(
        minutes=30 * rng.randrange(7) + rng.mostly(0, 1, 19, share=0.3)
    )
    lines = [{"item": 1, "sub": 0, "product": "c1060 ", "qty": 2.5}] * rng.mostly(
        1, 0, 3
    )
    day = rng.choice(["20231027", "20231003", "20230801"])
    payload = json.dumps({"doc": f"D{rng.randrange(50)}", "date": day, "lines": lines})
    responses = [
        "Gravação concluída",
        f" ÁREA {record_id} não há 7\nlinha 2",
        "área 1 não há 2",
        "",
        "\n",
    ]
    latency = timedelta(seconds=rng.choice([-60, 0, 59.5, 3600, 90000]))
    row = {
        "record_id": record_id,
        "status": rng.mostly(rng.choice("11223"), "X", " "),
        "return_text": rng.choice(responses).encode("latin-1"),
        "payload": rng.mostly(payload, *EDGE_CASE_PAYLOADS, share=0.15),
        "imported_on": rng.day_text(arrival_time),
        "imported_at": rng.mostly(
            f"{arrival_time:%H:%M}", "9:05", "24:00", "12:60", "", "17:01", "23:59"
        ),
        "origin": rng.mostly("PLANT", "FLEET"),
        "interface": rng.mostly("RAA01", "RAA02"),
        "branch": rng.mostly("0102", "0103"),
        "processed_at": rng.mostly(arrival_time + latency, None, share=0.3),
    }
    return rng.smudged(row, "record_id")


def _generate_response(rng: _MessyDataGenerator) -> dict:
    row = {
        "call_id": rng.randrange(40),
        "called_at": rng.choice(SAMPLE_DATES),
        "seq": rng.mostly(
            rng.choice(["1", "001", "9", "10", "70000"]),
            *MALFORMED_NUMBER_STRINGS,
            share=0.3,
        ),
        "message": "made-up reply",
        "command": rng.choice(["PREVIEW", "EXECUTE"]),
        "integration_kind": rng.mostly("INTEGRAR", "ESTORNAR"),
        "branch": "220",
        "date_from": rng.mostly(SAMPLE_DATES[0], SAMPLE_DATES[1]),
        "date_to": rng.mostly(SAMPLE_DATES[2], SAMPLE_DATES[2] + timedelta(hours=1)),
        "direction": "ENTRADA",
        "product": "C1060",
        "doc_key": f"D{rng.randrange(220)}",
        "item_no": rng.randrange(1, 3),
        "qty_pri": 2.5,
    }
    return rng.smudged(row, "call_id", "called_at")


def _generate_event(rng: _MessyDataGenerator, event_id: int) -> dict:
    row = {
        "event_id": event_id,
        "doc_key": rng.mostly(f"D{rng.randrange(160)}", ""),
        "operation": rng.mostly(rng.choice(["15", "16"]), "17"),
    }
    return rng.smudged(row, "event_id")


def _generate_correction_log(
    rng: _MessyDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    """Generate change histories whose final value usually matches the record's current value."""
    logged_columns = {
        "integration_queue": ["status", "status", "origin"],
        "stock_ledger": ["deleted", "deleted_id"],
        "production_orders": ["planned_end", "actual_end"],
    }
    entries = []
    for table, columns in logged_columns.items():
        for record in rng.sample(tables[table], 60):
            for column in rng.sample(columns, rng.choice([1, 2])):
                current_value = None if record[column] is None else str(record[column])
                values = [
                    rng.mostly("0", "+07", *MALFORMED_NUMBER_STRINGS, share=0.4),
                    "5",
                    current_value,
                ]
                for old, new in pairwise(values[:: rng.choice([1, 2])]):
                    entry = {
                        "entry_id": len(entries),
                        "table_name": rng.mostly(
                            table, table.upper(), None, share=0.04
                        ),
                        "record_id": rng.mostly(
                            record["record_id"], -1, None, share=0.06
                        ),
                        "column_name": rng.mostly(
                            column, f"{column} ", None, share=0.04
                        ),
                        "old_value": rng.mostly(old, None),
                        "new_value": rng.mostly(new, f"{new} ", None),
                    }
                    entries.append(entry)
    return entries
