"""Flatten the sparse rows of each date and entity by filling nulls and deduplicating."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.cleaning import quoted
from panelcast.operators.cleaning import count_valid_rows, filter_valid_rows
from panelcast.operators.segments import SEGMENT, GroupSegmenter
from panelcast.schema import DEFAULT_PANEL_COLUMNS, PanelColumns


def flatten(raw: DataFrame, columns: PanelColumns = DEFAULT_PANEL_COLUMNS) -> DataFrame:
    """Return one dense row per date, entity and target. Rows with invalid keys are dropped and their count logged."""
    valid_df = filter_valid_rows(raw, columns)
    segmenter = GroupSegmenter.plan(
        valid_df, columns.group, columns.order, count_valid_rows(raw, columns)
    )
    return deduplicate_by_key(
        fill_nulls_in_groups(valid_df, segmenter),
        [*columns.group, columns.target],
        columns.order,
    )


def fill_nulls_in_groups(df: DataFrame, segmenter: GroupSegmenter) -> DataFrame:
    """Backfill nulls within each group, then forward-fill any that remain.

    In descending order, the backfill value is the last non-null value so far. If there is none, the
    forward-fill value is the group's final non-null value, so one sort serves both directions.
    """
    value_cols = [
        name for name in df.columns if name not in (*segmenter.keys, *segmenter.order)
    ]
    partition_sql = ", ".join(map(quoted, segmenter.partition))
    order_desc_sql = ", ".join(f"{quoted(name)} DESC" for name in segmenter.order)
    window = f"PARTITION BY {partition_sql} ORDER BY {order_desc_sql}"
    running_window = f"{window} ROWS UNBOUNDED PRECEDING"
    # Use RANGE: with ROWS, Spark would compile and run a separate frame for every column's ``first``.
    full_window = f"{window} RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    candidate_exprs = []
    for i, name in enumerate(map(quoted, value_cols)):
        candidate_exprs.append(
            f"last({name}, true) OVER ({running_window}) AS _later_{i}"
        )
        candidate_exprs.append(
            f"first({name}, true) OVER ({full_window}) AS _final_{i}"
        )
    key_cols = map(quoted, (*segmenter.partition, *segmenter.order))
    candidates_df = segmenter.spread(segmenter.assign(df)).selectExpr(
        *key_cols, *candidate_exprs
    )
    coalesce_args = "_later_{0}, _final_{0}"
    if segmenter.is_split:
        cross_segment_df = F.broadcast(
            _cross_segment_fill_values(df, segmenter, value_cols)
        )
        candidates_df = candidates_df.join(
            cross_segment_df, segmenter.partition, "left"
        )
        coalesce_args = "_later_{0}, _beyond_{0}, _final_{0}"
    fill_exprs = {
        name: f"coalesce({coalesce_args.format(i)})"
        for i, name in enumerate(value_cols)
    }
    return candidates_df.selectExpr(
        *(
            f"{fill_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def _cross_segment_fill_values(
    df: DataFrame, segmenter: GroupSegmenter, value_cols: list[str]
) -> DataFrame:
    """For each segment of a large group, compute fill values for nulls that can't be backfilled within it."""
    boundary_exprs = (
        F.expr(
            f"{agg_func}({name}, if({name} IS NULL, NULL, {_sort_key_sql(segmenter.order)})) AS {prefix}_{i}"
        )
        for i, name in enumerate(map(quoted, value_cols))
        for agg_func, prefix in (("min_by", "_first"), ("max_by", "_last"))
    )
    large_groups_df = segmenter.assign(df.filter(segmenter.is_long))
    boundary_values_df = large_groups_df.groupBy(*segmenter.partition).agg(
        *boundary_exprs
    )

    desc_window = Window.partitionBy(*segmenter.keys).orderBy(F.desc(SEGMENT))
    later_segments_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return boundary_values_df.select(
        *segmenter.partition,
        *(
            F.coalesce(
                F.last(f"_first_{i}", True).over(later_segments_window),
                F.first(f"_last_{i}", True).over(full_window),
            ).alias(f"_beyond_{i}")
            for i in range(len(value_cols))
        ),
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key. Spark reduces each key to one row per task before any shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_rank", row_number).filter("_rank = 1").drop("_rank")


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row per key and add the key's original row count as ``n_copies``."""
    non_key_cols = [name for name in df.columns if name not in keys]
    first_value_exprs = (
        F.min_by(name, F.expr(_sort_key_sql(order_cols))).alias(name)
        for name in non_key_cols
    )
    deduplicated_df = df.groupBy(*keys).agg(
        *first_value_exprs, F.count("*").alias("n_copies")
    )
    return deduplicated_df.select(*df.columns, "n_copies")


def _sort_key_sql(order_cols: Sequence[str]) -> str:
    """Build one SQL expression for the sort key. A single column skips the struct so Spark can hash-aggregate."""
    return (
        quoted(order_cols[0])
        if len(order_cols) == 1
        else f"struct({', '.join(map(quoted, order_cols))})"
    )
