"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed.
Growing from n to n + 1 shards moves 1 / (n + 1) of the rows, all into the new shard, so shards can be
added to a corpus without rewriting the remaining rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.cleaning import unique_column_name
from panelcast.llm.frames import (
    hash_range_bucket,
    row_hash,
    get_shuffle_partitions,
    split_skewed_partitions,
)
from panelcast.sources.folders import releasing_scratch
from panelcast.sources.tables import with_stored_row_numbers

SHARD_COLUMN = "shard"
SLOT_COLUMN = "slot"
# The multiplier of the algorithm's 64-bit linear congruential generator.
JUMP_HASH_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key: its last jump target below ``n_shards``."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    while len(active_indices):
        keys = keys * JUMP_HASH_MULTIPLIER + 1
        next_shards = (shards[active_indices] + 1) * (2**31 / ((keys >> 33) + 1))
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        keys = keys[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return the zero-based shard for a key column. Keys are hashed as strings, so their type doesn't matter."""
    if not 0 < n_shards < 2**31:
        raise ValueError("the number of shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return jump_hash_udf(F.xxhash64(F.col(key).cast("string")))


def write_shards(
    df: DataFrame, path: str, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Write a new Parquet table partitioned by shard and read it back with ``read_shards``.

    Rows within a shard are ordered pseudo-randomly by a content hash. Each shard is split by hash range
    into files written by separate tasks, so no task holds a whole shard and the order doesn't depend on
    the file count. Rows with equal keys, including null keys, go to the same shard. Duplicate rows each get
    a slot, and large runs of duplicates are spread over several files. Null, empty and very long values are
    stored unchanged. Existing ``shard`` or ``slot`` columns are replaced. Empty input produces no shards.
    """
    shard = shard_for_key(key, n_shards)
    sort_key = row_hash(df.drop(SHARD_COLUMN, SLOT_COLUMN))
    sharded_df = df.withColumn(SHARD_COLUMN, shard).drop(SLOT_COLUMN)
    file_col = unique_column_name(df, "file")
    files_per_shard = math.ceil(get_shuffle_partitions(df) / n_shards)
    bucketed_df = sharded_df.withColumn(
        file_col,
        F.col(SHARD_COLUMN) * files_per_shard
        + hash_range_bucket(sort_key, files_per_shard),
    )
    with releasing_scratch(df.sparkSession):
        bucketed_df, n_extra_partitions = split_skewed_partitions(
            bucketed_df, file_col, sort_key, key
        )
        partitioned_df = bucketed_df.repartitionById(
            n_shards * files_per_shard + n_extra_partitions, F.col(file_col)
        ).drop(file_col)
        partitioned_df.sortWithinPartitions(SHARD_COLUMN, sort_key).write.partitionBy(
            SHARD_COLUMN
        ).parquet(path, compression="zstd")
    return read_shards(df.sparkSession, path, sharded_df.schema)


def read_shards(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a sharded table with its ``shard`` column and ``slot``, the zero-based row number within each shard."""
    reader = spark.read.schema(schema) if schema else spark.read
    return with_stored_row_numbers(reader.parquet(path), SLOT_COLUMN, SHARD_COLUMN)


def find_rows_to_reshard(
    sharded_df: DataFrame, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the table is resharded to ``n_shards``, with their ``new_shard``."""
    return sharded_df.withColumn("new_shard", shard_for_key(key, n_shards)).filter(
        F.col("new_shard") != F.col(SHARD_COLUMN)
    )
