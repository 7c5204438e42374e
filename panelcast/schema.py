"""Column names and declared schemas of the returns panel."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

ROW_ID = "row_id"
DATE = "trade_date"
ENTITY = "entity_id"
RETURN = "t0_return"
TARGET = "t1_return"
SIGNAL = "group_e_all_sg90"
YEAR = "year"
YEAR_MONTH = "year_month"
ORIGIN = "origin"
PREDICTION = "prediction"

FAMILY_SCORES = {
    family: tuple(
        f"{family}_{part}{horizon}"
        for horizon in ("", "_sg90", "_sg365")
        for part in ("all", "head", "body")
    )
    for family in ("global", "group_a", "group_e", "group_am")
}
SCORES = tuple(score for scores in FAMILY_SCORES.values() for score in scores)
VALUE_COLUMNS = (RETURN, TARGET, *SCORES)

ROW_KEY = (ROW_ID, DATE, ENTITY)
SCORING_COLUMNS = (*ROW_KEY, SIGNAL, TARGET)

RAW_PANEL_SCHEMA = StructType(
    [
        StructField(ROW_ID, LongType()),
        StructField(DATE, StringType()),
        StructField(ENTITY, StringType()),
        *(StructField(name, DoubleType()) for name in VALUE_COLUMNS),
    ]
)

FILE_NAME = "file_name"
LINE_NO = "line_no"
LINE_TEXT = "line_text"

# Schema and expected header of the source CSV files.
CSV_SCHEMA = StructType(RAW_PANEL_SCHEMA.fields[1:])
KEY_HEADERS = {"DATE": DATE, "RP_ENTITY_ID": ENTITY}
CSV_HEADER = (*KEY_HEADERS, *(name.upper() for name in VALUE_COLUMNS))


@dataclass(frozen=True)
class PanelColumns:
    """Mapping of column roles to column names, for panels with non-default names.

    ``order`` is the sort key within a date and entity and must be unique within that group.
    """

    date: str = DATE
    entity: str = ENTITY
    order: tuple[str, ...] = (ROW_ID,)
    returns: str = RETURN
    target: str = TARGET

    @property
    def group(self) -> tuple[str, str]:
        """The grouping key shared by all sparse rows of one observation."""
        return self.date, self.entity

    def values(self, column_names: Iterable[str]) -> list[str]:
        """Return ``column_names`` without the grouping and ordering columns."""
        return [name for name in column_names if name not in (*self.group, *self.order)]


DEFAULT_PANEL_COLUMNS = PanelColumns()


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise ``ValueError`` listing every missing column, unexpected column and type mismatch."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    errors = [
        f"{name} is not declared" for name in actual_types if name not in expected_types
    ]
    for name, expected_type in expected_types.items():
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif actual_types[name] != expected_type:
            errors.append(f"{name} is {actual_types[name]}, not {expected_type}")
    if errors:
        raise ValueError(
            "table does not match its declared schema: " + "; ".join(errors)
        )
