"""Expressions that split and parse the fields of a CSV line.

Spark's CSV reader doesn't distinguish between too few fields, too many fields and a malformed number,
and it supports only one null marker. The panel files need these checks per line and several null markers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.cleaning import finite_sql

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^,])*+),'
QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(QUOTED_FIELD_PATTERN), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def is_present_sql(field: str) -> str:
    """Return a SQL predicate that is true if the field exists and isn't a null marker."""
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"coalesce({field} NOT IN ({markers}), false)"


def parse_text_sql(field: str) -> str:
    """Return SQL that evaluates to the field's text, or null if it is missing."""
    return f"CASE WHEN {is_present_sql(field)} THEN {field} END"


def parse_number_sql(field: str) -> str:
    """Return SQL that parses a finite decimal, allowing surrounding spaces; anything else becomes null."""
    is_decimal = f"{field} != '' AND {field} RLIKE r'{DECIMAL_PATTERN}'"
    return (
        f"CASE WHEN {is_decimal} THEN {finite_sql(f'try_cast({field} AS double)')} END"
    )
