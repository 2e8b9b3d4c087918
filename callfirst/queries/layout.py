"""Helpers that compact wide results by packing related columns into arrays."""

from collections.abc import Iterable

from callfirst.functions.text import array_of
from callfirst.schema import CONTEXT_COLUMNS, NUMERIC_COLUMNS


def pack_as_array(alias: str, columns: Iterable[str]) -> str:
    """Return a SQL expression that packs ``columns`` into an array named ``alias``."""
    return f"{array_of(columns)} AS {alias}"


LEAD_VALUES = (
    pack_as_array("context_values", CONTEXT_COLUMNS),
    pack_as_array("numeric_values", NUMERIC_COLUMNS),
)
FULL_LEAD_COLUMNS = (
    "lead_id",
    "user_id",
    "assignment_ts",
    "assignment_date",
    *LEAD_VALUES,
)
