"""Mitigate data skew by splitting hot keys into segments, so no window or join runs a huge group in one task.

Keys are sampled to detect large groups and choose range boundaries along their sort order. Boundaries
only affect how work is distributed: every row is still processed, and any boundaries give the same result.
If there are no large groups, the operators fall back to a plain window or join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelcast.functions.cleaning import quoted
from panelcast.schema import ROW_ID

SEGMENT = "_segment"

LARGE_GROUP_CONF_KEY = "spark.panelcast.longGroupRows"
LARGE_GROUP_ROWS = 125_000
SEGMENTS_PER_LARGE_GROUP = 8
SEGMENTS_PER_PARTITION = 16
SAMPLES_PER_SEGMENT = 32
# Caps the size of the sample, the boundary list and every per-segment table, regardless of input size.
MAX_SEGMENTS = 65_536
# Number of rows, with all their features, that one task can sort in memory.
TASK_ROWS = 150_000


@dataclass(frozen=True, eq=False)
class GroupSegmenter:
    """A plan for splitting large ``keys`` groups into segments that are contiguous in ``order``.

    If any group is split, ``is_long`` flags the rows of those groups and ``number`` gives their segment ID.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    most_segments: int = 1
    is_long: Column | None = None
    number: Column | None = None
    n_rows: int = 0

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_rows: int | None = None,
    ) -> Self:
        """Compute segment boundaries for groups that would fill more than half a shuffle partition.

        This scans ``rows``. If they are expensive to compute, pass a cheaper DataFrame with the same
        keys, such as the input table. Pass ``n_rows`` if it is already known to skip the count.
        """
        keys, order, conf = tuple(keys), tuple(order), rows.sparkSession.conf
        n_rows = rows.count() if n_rows is None else n_rows
        large_group_threshold = int(
            conf.get(LARGE_GROUP_CONF_KEY, str(LARGE_GROUP_ROWS))
        )
        if n_rows <= large_group_threshold:
            return cls(keys, order, n_rows=n_rows)

        n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        n_segments = min(SEGMENTS_PER_PARTITION * n_partitions, MAX_SEGMENTS)
        rows_per_segment = math.ceil(
            max(large_group_threshold / SEGMENTS_PER_LARGE_GROUP, n_rows / n_segments)
        )
        group_hash = F.xxhash64(
            *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
        )
        boundaries_df = _sample_segment_boundaries(rows, keys, order, rows_per_segment)
        large_group_hashes, max_boundaries, boundaries_json = boundaries_df.agg(
            F.collect_list(group_hash),
            F.max(F.size("cuts")),
            F.to_json(F.sort_array(F.flatten(F.collect_list("cuts")))),
        ).first()
        if not large_group_hashes:
            return cls(keys, order, n_rows=n_rows)

        # As a literal, the boundaries are sent to each executor once; a join would copy them to every row.
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(rows.select(*keys, *order).schema)
        )
        segment_id = _bisect_right(
            boundaries,
            F.struct(*keys, *order),
            max_boundaries * len(large_group_hashes),
        )
        return cls(
            keys,
            order,
            max_boundaries + 1,
            group_hash.isin(large_group_hashes),
            segment_id,
            n_rows,
        )

    @property
    def is_split(self) -> bool:
        """Whether any group is split into segments."""
        return self.most_segments > 1

    @property
    def partition(self) -> list[str]:
        """The partition columns for the output of ``assign``."""
        return [*self.keys, SEGMENT] if self.is_split else list(self.keys)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``SEGMENT`` if any group is split. It increases with ``order`` in large groups and is null elsewhere."""
        return (
            rows.withColumn(SEGMENT, F.when(self.is_long, self.number))
            if self.is_split
            else rows
        )

    def spread(self, segmented_df: DataFrame) -> DataFrame:
        """Repartition the output of ``assign`` into tasks of bounded size for window operations."""
        return repartition_by_row_count(segmented_df, self.n_rows, self.partition)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join to a lookup table with one row per key, salting the keys of large groups."""
        if not self.is_split:
            return rows.join(lookup_df, list(self.keys), how)
        n_salts = F.when(self.is_long, self.most_segments).otherwise(1).cast("long")
        salted_df = rows.withColumn(SEGMENT, F.pmod(F.xxhash64(*self.order), n_salts))
        replicated_df = lookup_df.withColumn(
            SEGMENT, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, self.partition, how).drop(SEGMENT)


def repartition_by_row_count(
    rows: DataFrame, n_rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition ``n_rows`` rows by ``keys``, targeting at most ``TASK_ROWS`` rows per task.

    By default, Spark sizes tasks by compressed bytes. Sparse rows, and rows that are about to gain many
    columns, take many times that in memory, which makes every sort spill.
    """
    if n_rows <= TASK_ROWS:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(n_rows / TASK_ROWS / n_cores), *map(quoted, keys)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = ROW_ID,
) -> DataFrame:
    """Plan and run ``GroupSegmenter.join``, salting hot keys by ``spread_by``. ``rows`` should be cheap to scan."""
    return GroupSegmenter.plan(rows, keys, [spread_by]).join(rows, lookup_df, how)


def _sample_segment_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_segment: int
) -> DataFrame:
    """Sample each large group's boundaries into ``cuts``: key and order values about ``rows_per_segment`` rows apart."""
    samples_per_segment = min(SAMPLES_PER_SEGMENT, rows_per_segment)
    sample_index = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        rows.select(*keys, *order)
        .sample(samples_per_segment / rows_per_segment, seed=0)
        .withColumn(SEGMENT, F.floor(sample_index / samples_per_segment))
        .filter(F.col(SEGMENT) > 0)
        .groupBy(*keys, SEGMENT)
        .agg(F.min(F.struct(*keys, *order)).alias("cut"))
        .groupBy(*keys)
        .agg(F.collect_list("cut").alias("cuts"))
        .filter(F.size("cuts") >= SEGMENTS_PER_LARGE_GROUP)
    )


def _bisect_right(ascending: Column, value: Column, max_length: int) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(ascending, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = [2**power for power in reversed(range(max_length.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
