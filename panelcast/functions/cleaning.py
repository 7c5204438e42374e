"""Expressions that replace invalid values with nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def finite_sql(value: str) -> str:
    """Return SQL that replaces NaN and infinities in ``value`` with null. Spark orders NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_null(name: str) -> Column:
    """Return the named column with NaN and infinities replaced by null."""
    return F.expr(finite_sql(quoted(name)))


def parse_iso_date(name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid date in strict ``YYYY-MM-DD`` format."""
    text = F.col(quoted(name)).cast("string")
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
