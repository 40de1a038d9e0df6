"""Mapping between plant and ERP branch codes.

Codes are matched by numeric value, so '0220' is plant branch 220 and '103' is ERP branch 0103.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from crosstally.functions.logic import map_codes
from crosstally.functions.text import text_equals


class Branch(NamedTuple):
    plant: str
    erp: str
    name: str


# Branches that exist in both systems: plant code, ERP code and display name.
BRANCHES = (
    Branch("210", "0102", "NORTE"),
    Branch("220", "0103", "SUL"),
    Branch("280", "0104", "LESTE"),
    Branch("510", "0105", "OESTE"),
)

_BRANCHES_BY_NUMBER = {
    code.lstrip("0"): b for b in BRANCHES for code in (b.plant, b.erp)
}


def find_branch(code: str) -> Branch | None:
    """Look up a branch by its plant or ERP code. Return None for an unknown number."""
    if not re.fullmatch(r" *[0-9]+ *", code):
        raise ValueError(f"a branch is a number, not {code!r}")
    return _BRANCHES_BY_NUMBER.get(code.strip().lstrip("0"))


def is_plant_branch(name: str, code: str) -> Column:
    """Check whether the column equals, as text, the plant code of the branch given by ``code``."""
    branch = find_branch(code)
    return text_equals(name, branch.plant) if branch else lit(False)


def plant_branch(name: str) -> Column:
    """Map a plant or ERP branch code to the plant code, or null if it is unknown."""
    return map_codes(
        _number(name), {number: b.plant for number, b in _BRANCHES_BY_NUMBER.items()}
    )


def to_erp_branch_or_null(name: str) -> Column:
    """Map a plant or ERP branch code to the ERP code, or null if it is unknown."""
    return map_codes(
        _number(name), {number: b.erp for number, b in _BRANCHES_BY_NUMBER.items()}
    )


def erp_branch(name: str) -> Column:
    """Map a plant branch code to the ERP code, leaving other values unchanged."""
    return coalesce(map_codes(_number(name), {b.plant: b.erp for b in BRANCHES}), name)


def branch_label(name: str) -> Column:
    """Map a plant or ERP code to a label like '0102 - NORTE', leaving other values unchanged."""
    labels = {
        number: f"{b.erp} - {b.name}" for number, b in _BRANCHES_BY_NUMBER.items()
    }
    return coalesce(map_codes(_number(name), labels), name)


def _number(name: str) -> str:
    return f"trim(LEADING '0' FROM trim({name}))"
