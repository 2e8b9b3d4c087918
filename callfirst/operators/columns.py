"""Column roles, and forcing a table into the columns that a model expects."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StructField

from callfirst.functions.text import quoted
from callfirst.schema import ID_COLUMNS, MISSING_LEVEL, TARGET, TIME_COLUMNS

FEATURE_ROLES = ("categorical", "numeric")


def require_columns(rows: DataFrame, names: Iterable[str], subject: str) -> None:
    """Fail before any job starts, naming every one of ``names`` that ``rows`` lacks."""
    absent = sorted(set(names) - set(rows.columns))
    if absent:
        raise ValueError(f"{subject} lack the columns: {', '.join(absent)}")


def require_unique_leads(leads: DataFrame, keys: Sequence[str] = ("lead_id",)) -> None:
    """Fail unless ``keys`` identify every row. A repeated lead would have its events counted twice."""
    repeated = (
        leads.groupBy(*keys)
        .count()
        .filter("count > 1 OR lead_id IS NULL")
        .limit(5)
        .collect()
    )
    if repeated:
        raise ValueError(
            f"Lead ids must be present and unique, unlike: {[row.lead_id for row in repeated]}"
        )


def infer_column_role(field: StructField) -> str:
    """One of ``id``, ``time``, ``target``, ``numeric`` and ``categorical``."""
    if field.name in ID_COLUMNS:
        return "id"
    if field.name in TIME_COLUMNS:
        return "time"
    if field.name == TARGET:
        return "target"
    return (
        "numeric"
        if isinstance(field.dataType, NumericType | BooleanType)
        else "categorical"
    )


@dataclass(frozen=True)
class FeatureList:
    """The ordered input columns of a model, and which of them are categories."""

    names: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, table: DataFrame) -> "FeatureList":
        """Every column of ``table`` that is not an id, a time or the label."""
        roles = {field.name: infer_column_role(field) for field in table.schema}
        return cls(
            tuple(name for name, role in roles.items() if role in FEATURE_ROLES),
            tuple(name for name, role in roles.items() if role == "categorical"),
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        """The features that are not categories."""
        return tuple(name for name in self.names if name not in self.categorical)

    def role(self, name: str) -> str:
        """Whether a feature is ``categorical`` or ``numeric``."""
        return "categorical" if name in self.categorical else "numeric"

    def filler(self, name: str) -> str:
        """SQL for the value that stands in for a feature whose column is absent altogether."""
        return f"'{MISSING_LEVEL}'" if name in self.categorical else "0"

    def only(self, names: Iterable[str]) -> "FeatureList":
        """Those of ``names`` that are in this list, in the order given."""
        kept = tuple(name for name in names if name in self.names)
        return FeatureList(
            kept, tuple(name for name in kept if name in self.categorical)
        )

    def without(self, names: Iterable[str]) -> "FeatureList":
        """This list less ``names``."""
        dropped = set(names)
        return self.only(name for name in self.names if name not in dropped)

    def to_json(self) -> list[dict[str, str]]:
        """The features in order, each with its role."""
        return [{"feature": name, "role": self.role(name)} for name in self.names]

    @classmethod
    def from_json(cls, entries: list[dict[str, str]]) -> "FeatureList":
        """The inverse of ``to_json``."""
        return cls(
            tuple(entry["feature"] for entry in entries),
            tuple(
                entry["feature"] for entry in entries if entry["role"] == "categorical"
            ),
        )


def align_to_schema(
    leads: DataFrame, features: FeatureList, keep: Iterable[str]
) -> DataFrame:
    """The ``keep`` columns, then exactly ``features`` in their order and types.

    An absent column becomes 0 or ``missing``, and a value that is no number becomes null. A null
    stays null: it says that the value is unknown, which the models have learnt to handle.
    """
    present = set(leads.columns)

    def aligned(name: str) -> str:
        value = quoted(name) if name in present else features.filler(name)
        return f"try_cast({value} AS {'STRING' if name in features.categorical else 'DOUBLE'}) AS {quoted(name)}"

    return leads.selectExpr(*keep, *map(aligned, features.names))


def fill_missing_categories(rows: DataFrame, categorical: Iterable[str]) -> DataFrame:
    """Turn categories into text in which null is the level ``missing``."""
    filled = {
        name: f"coalesce(CAST({quoted(name)} AS STRING), '{MISSING_LEVEL}') AS {quoted(name)}"
        for name in categorical
    }
    return rows.selectExpr(*(filled.get(name, quoted(name)) for name in rows.columns))
