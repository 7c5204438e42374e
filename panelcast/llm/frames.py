"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelcast.functions.cleaning import quoted, unique_column_name
from panelcast.operators.segments import LARGE_GROUP_ROWS, LARGE_GROUP_CONF_KEY
from panelcast.sources.folders import materialize

# Maximum number of salts a hot key is split across in a join.
N_SALTS = 4096


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_range_bucket(hashes: Column, n_ranges: int) -> Column:
    """Map a 64-bit hash to one of ``n_ranges`` equal-width, ascending ranges."""
    return F.shiftright((F.shiftright(hashes, 33) + 2**30) * n_ranges, 31).cast("int")


def row_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash over all columns that Spark can hash."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.lit(0), *map(quoted, hashable_cols))


def split_skewed_partitions(
    rows: DataFrame, partition_col: str, order: Column, key: str
) -> tuple[DataFrame, int]:
    """Renumber ``partition_col`` to split large duplicate groups; return the rows and the number of added partitions.

    Duplicates are rows that tie on ``partition_col`` and ``order``, so hashing cannot separate them. They also share
    ``key``, so key counts alone can rule out skew. A group larger than a shuffle partition is spread over
    new partitions inserted at its position, which preserves the sort order by partition and ``order``.
    The assignment is materialized so that it stays the same across task retries.
    """
    n_rows, max_key_rows = (
        rows.groupBy(F.xxhash64(key))
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    large_group_rows = int(
        rows.sparkSession.conf.get(LARGE_GROUP_CONF_KEY, str(LARGE_GROUP_ROWS))
    )
    partition_rows = max(
        large_group_rows, (n_rows or 0) // get_shuffle_partitions(rows)
    )
    if (max_key_rows or 0) <= partition_rows:
        return rows, 0

    sort_key = unique_column_name(rows, "place")
    keyed_rows = rows.withColumn(
        sort_key, F.struct(F.col(partition_col).alias("part"), order.alias("order"))
    )
    group_sizes = keyed_rows.groupBy(sort_key).agg(
        F.ceil(F.count("*") / partition_rows).cast("int").alias("n_parts")
    )
    # Safe to collect: each skewed group exceeds a shuffle partition, so there are fewer groups than partitions.
    skewed_df = group_sizes.filter(F.col("n_parts") > 1)
    skewed_json, n_added = skewed_df.agg(
        F.to_json(F.collect_list(F.struct("*"))), F.sum(F.col("n_parts") + 1)
    ).first()
    if not n_added:
        return rows, 0

    skewed_groups = F.from_json(F.lit(skewed_json), ArrayType(skewed_df.schema))
    preceding_groups = F.filter(
        skewed_groups, lambda group: group[sort_key] < F.col(sort_key)
    )
    partition_id = F.aggregate(
        preceding_groups,
        F.col(partition_col),
        lambda acc, group: acc + group["n_parts"] + 1,
    )
    n_splits = F.get(
        F.filter(skewed_groups, lambda group: group[sort_key] == F.col(sort_key)), 0
    )["n_parts"]
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), n_splits).cast("int")
    skewed_rows = (
        keyed_rows.filter(n_splits.isNotNull())
        .withColumn(partition_col, partition_id + 1 + salt)
        .drop(sort_key)
    )
    regular_rows = (
        keyed_rows.filter(n_splits.isNull())
        .withColumn(partition_col, partition_id)
        .drop(sort_key)
    )
    return regular_rows.union(materialize(skewed_rows)), n_added


def aggregate_with_salts(
    rows: DataFrame, key: str, spread_by: str, **values: Column
) -> DataFrame:
    """Aggregate by ``key``, with partial aggregation before the shuffle, for use in ``salted_join``.

    Also collects the salts, derived from ``spread_by``, that occur among each key's rows.
    """
    salts = F.collect_set(_salt(spread_by)).alias(
        unique_column_name(rows, f"{key}_salt")
    )
    return rows.groupBy(key).agg(
        salts, *(value.alias(name) for name, value in values.items())
    )


def salted_join(
    rows: DataFrame, aggregates: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Join rows to their ``aggregate_with_salts`` result on a non-null key, salting to split hot keys.

    Each aggregate row is replicated only for the salts that occur, so single-row keys add no replication.
    """
    salt_col = unique_column_name(rows, f"{key}_salt")
    replicated = aggregates.withColumn(salt_col, F.explode(salt_col))
    return (
        rows.withColumn(salt_col, _salt(spread_by))
        .join(replicated, [key, salt_col])
        .drop(salt_col)
    )


def with_group_aggregates(
    rows: DataFrame, key: str, spread_by: str, **values: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without moving a whole group to one task."""
    return salted_join(
        rows, aggregate_with_salts(rows, key, spread_by, **values), key, spread_by
    )


def _salt(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(N_SALTS)).cast("short")


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``id`` and keep one row per ``id``: the maximum by the remaining columns."""
    value_cols = [name for name in rows.columns if name != "id"]
    valid_rows = rows.filter(F.col("id").isNotNull())
    return (
        valid_rows.groupBy("id")
        .agg(F.max(F.struct(*value_cols)).alias("row"))
        .select("id", "row.*")
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether a numeric array is non-null and contains no null, NaN or infinite values."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))
