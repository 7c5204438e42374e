"""Parse and audit numbered lines from the panel's CSV files."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.cleaning import quoted
from panelcast.functions.csv_fields import (
    is_present_sql,
    parse_number_sql,
    split_fields,
    parse_text_sql,
)
from panelcast.operators.segments import salted_join
from panelcast.schema import (
    CSV_SCHEMA,
    CSV_HEADER,
    FILE_NAME,
    KEY_HEADERS,
    LINE_NO,
    LINE_TEXT,
    DEFAULT_PANEL_COLUMNS,
    ROW_ID,
)
from panelcast.sources.folders import materialize

LINE_KIND = "kind"
IS_LOADED = "is_loaded"
LOADED_KINDS = ("short", "complete")
BODY_KINDS = ("blank", *LOADED_KINDS, "too_long")


def with_header_mapping(
    files_df: DataFrame, header_col: str, schema: StructType
) -> DataFrame:
    """Map each header to the schema, adding ``n_fields``, field positions (``places``) and validation columns.

    Name matching ignores ASCII case, and the first occurrence of a duplicate is used. The validation columns are
    ``unknown_columns``, ``absent_columns`` and ``refused``, which is true if the date or entity column is missing.
    """
    aliases = F.create_map(
        *(F.lit(name.lower()) for pair in KEY_HEADERS.items() for name in pair)
    )

    def normalize_name(field: Column) -> Column:
        lowercase_name = F.translate(field, ascii_uppercase, ascii_lowercase)
        return F.coalesce(aliases[lowercase_name], lowercase_name)

    expected = F.lit(schema.names)
    missing = F.array_except(F.lit(schema.names), "names")
    mapping_cols = {
        "n_fields": F.size("names"),
        "places": F.transform(
            expected, lambda name: (F.array_position("names", name) - 1).cast("int")
        ),
        "unknown_columns": F.array_except("names", expected),
        "absent_columns": missing,
        "refused": F.arrays_overlap(missing, F.lit(list(DEFAULT_PANEL_COLUMNS.group))),
    }
    normalized_df = files_df.withColumn(
        "names", F.transform(split_fields(F.col(header_col)), normalize_name)
    )
    return normalized_df.withColumns(mapping_cols).drop("names")


def classify_lines(
    lines_df: DataFrame, n_fields: int | Column = len(CSV_SCHEMA)
) -> DataFrame:
    """Add each line's ``fields`` and its ``kind``: header, blank, short, complete or too_long."""
    field_count = F.size("fields")
    kind = (
        F.when(F.col(LINE_NO) == 1, "header")
        .when(F.trim(LINE_TEXT) == "", "blank")
        .when(field_count < n_fields, "short")
        .when(field_count == n_fields, "complete")
        .otherwise("too_long")
    )
    # Wrap the split in a generator so it is evaluated once instead of being inlined into every filter.
    split_df = lines_df.withColumn(
        "fields", F.explode_outer(F.array(split_fields(F.col(LINE_TEXT))))
    )
    return split_df.withColumn(LINE_KIND, kind)


def parse_lines(classified_df: DataFrame, schema: StructType = CSV_SCHEMA) -> DataFrame:
    """Parse non-header, non-blank lines into typed columns, with ``is_loaded`` false for lines with too many fields.

    Fields are mapped by the ``places`` column if present, otherwise by position. Missing or malformed fields are null.
    """
    # A single loop over the fields keeps the generated code small enough for the JVM to compile.
    numbers = F.expr(f"transform(fields, field -> {parse_number_sql('field')})")
    select_exprs = []
    for i, field in enumerate(schema):
        position = f"places[{i}]" if "places" in classified_df.columns else i
        dtype = field.dataType.simpleString()
        text_sql = parse_text_sql(f"get(fields, {position})")
        value_sql = (
            f"get(numbers, {position})"
            if dtype == "double"
            else f"try_cast({text_sql} AS {dtype})"
        )
        select_exprs.append(f"{value_sql} AS {quoted(field.name)}")
    parsed_df = classified_df.filter(
        ~F.col(LINE_KIND).isin("header", "blank")
    ).withColumn("numbers", numbers)
    return parsed_df.selectExpr(
        FILE_NAME,
        LINE_NO,
        LINE_TEXT,
        *select_exprs,
        f"{LINE_KIND} != 'too_long' AS {IS_LOADED}",
    )


def select_loaded_records(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of ``parse_lines`` to loaded records, dropping the flag and the raw line text."""
    return parsed_df.filter(IS_LOADED).drop(IS_LOADED, LINE_TEXT)


def with_row_ids(records_df: DataFrame) -> DataFrame:
    """Replace the file name and line number of stored records with a ``row_id`` that increases in that order."""
    preceding_files = Window.orderBy(FILE_NAME).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        records_df.groupBy(FILE_NAME)
        .agg(F.max(LINE_NO).alias("n_lines"))
        .select(
            FILE_NAME,
            F.zeroifnull(F.sum("n_lines").over(preceding_files)).alias("offset"),
        )
    )
    joined_df = salted_join(
        records_df, materialize(offsets_df), [FILE_NAME], spread_by=LINE_NO
    )
    data_cols = [
        name for name in records_df.columns if name not in (FILE_NAME, LINE_NO)
    ]
    return joined_df.select(
        (F.col("offset") + F.col(LINE_NO)).alias(ROW_ID), *data_cols
    )


def audit_files(
    classified_df: DataFrame, header: Sequence[str] = CSV_HEADER, n_keys: int = 2
) -> DataFrame:
    """Validate each file's header and count its other lines by kind, plus loaded lines with malformed numbers."""
    kind = F.col(LINE_KIND)
    is_bad_number = (
        f"{is_present_sql('field')} AND ({parse_number_sql('field')}) IS NULL"
    )
    has_bad_number = F.expr(
        f"exists(slice(fields, {n_keys + 1}, {len(header)}), field -> {is_bad_number})"
    )
    return classified_df.groupBy(FILE_NAME).agg(
        F.bool_or((kind == "header") & (F.col(LINE_TEXT) == ",".join(header))).alias(
            "header_ok"
        ),
        F.count_if(kind != "header").alias("n_lines"),
        *(F.count_if(kind == name).alias(f"n_{name}") for name in BODY_KINDS),
        F.count_if(kind.isin(*LOADED_KINDS) & has_bad_number).alias("n_bad_number"),
    )


def infer_column_types(
    classified_df: DataFrame, n_fields: int = len(CSV_SCHEMA)
) -> DataFrame:
    """Infer the narrowest type (integer, double or string) that fits all loaded values, per file and field."""
    padded_fields = F.expr(
        f"concat(fields, array_repeat('', {n_fields} - size(fields)))"
    )
    is_present = is_present_sql("field")
    is_number = f"({parse_number_sql('field')}) IS NOT NULL"
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when((F.col("n_missing") == 0) & ~F.col("has_fraction"), "integer")
        .otherwise("double")
    )
    return (
        _filter_loaded_lines(classified_df)
        .select(FILE_NAME, F.posexplode_outer(padded_fields).alias("place", "field"))
        .selectExpr("*", f"{is_present} AS is_present", f"{is_number} AS is_number")
        .groupBy(FILE_NAME, (F.col("place") + 1).alias("field_no"))
        .agg(
            F.expr("count_if(NOT is_present) AS n_missing"),
            F.expr("count_if(is_number) AS n_numbers"),
            F.expr("count_if(is_present AND NOT is_number) AS n_text"),
            F.expr("bool_or(is_number AND field RLIKE '[.eE]') AS has_fraction"),
        )
        .withColumn("inferred_type", inferred_type)
        .drop("has_fraction")
    )


def _filter_loaded_lines(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(F.col(LINE_KIND).isin(*LOADED_KINDS))
