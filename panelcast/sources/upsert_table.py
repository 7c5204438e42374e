"""A merge-on-read Parquet table that supports batch upserts.

Each batch writes its rows as a new layer of partitioned files, then a small commit file listing the live
directories. Upsert cost is therefore proportional to the changed data, commits are atomic, and replayed
batches are ignored. An instance deletes the files it wrote once no retained commit references them;
orphaned files from earlier runs can be deleted manually.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.schema import YEAR
from panelcast.sources.folders import (
    FileTracker,
    list_names,
    read_json,
    get_size_bytes,
    generate_unique_name,
)

LAYER = "layer"
# Partitions with more layers than this are compacted.
MAX_LAYERS = 8

LayersByPartition = dict[str, list[str]]


@dataclass(frozen=True)
class UpsertTable:
    """A table in which a batch's rows for a key replace all earlier rows with that key.

    The key must determine the partition column ``split_by``. Without ``keys`` the table is append-only.
    Time travel covers the last ``kept_commits`` commits; replaying a batch needs two. ``gathers`` rebalances
    each batch by partition to write fewer files; disable it for tables with few partitions and wide rows.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    split_by: str = YEAR
    kept_commits: int = 2
    gathers: bool = True

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        file_names = list_names(self.spark, f"{self.path}/_commits")
        batch_ids = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def parts(self, before: int | None = None) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        commit = self._last_commit(before)
        return (
            [partition.partition("=")[2] for partition in commit["layers"]]
            if commit
            else []
        )

    def read(
        self, parts: Collection | None = None, before: int | None = None
    ) -> DataFrame | None:
        """Read the table, optionally only partitions ``parts`` or as it was ``before`` a batch; None if no commit."""
        commit = self._last_commit(before)
        if commit is None:
            return None
        selected_partitions = (
            commit["layers"]
            if parts is None
            else {f"{self.split_by}={value}" for value in parts}
        )
        layers = {
            partition: layer_dirs
            for partition, layer_dirs in commit["layers"].items()
            if partition in selected_partitions
        }
        return self._resolve(layers, StructType.fromJson(commit["schema"]))

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows`` as batch ``batch_id``; do nothing if that batch or a later one is already committed."""
        if batch_id < self.next_batch():
            return
        commit = self._last_commit(batch_id)
        layers = commit["layers"] if commit else {}
        for partition, new_dirs in self._write(batch_id, rows).items():
            layers[partition] = layers.get(partition, []) + new_dirs
        layers_to_compact = {
            partition: self._to_compact(layer_dirs)
            for partition, layer_dirs in layers.items()
            if len(layer_dirs) > MAX_LAYERS
        }
        if layers_to_compact:
            for partition, new_dirs in self._write(
                batch_id, self._resolve(layers_to_compact, rows.schema)
            ).items():
                layers[partition] = (
                    layers[partition][: -len(layers_to_compact[partition])] + new_dirs
                )
        self._own.write_json(
            self._commit_path(batch_id),
            {"schema": rows.schema.jsonValue(), "layers": layers},
        )
        self._release_superseded()

    @cached_property
    def _own(self) -> FileTracker:
        return FileTracker(self.spark)

    def _to_compact(self, layer_dirs: list[str]) -> list[str]:
        """Select only the delta layers until they reach the base layer's size, so large partitions are rarely rewritten."""
        base_size, *delta_sizes = (
            get_size_bytes(self.spark, f"{self.path}/{layer_dir}")
            for layer_dir in layer_dirs
        )
        return layer_dirs if sum(delta_sizes) >= base_size else layer_dirs[1:]

    def _release_superseded(self) -> None:
        commit_paths = [
            self._commit_path(batch_id)
            for batch_id in self.batches()[-self.kept_commits :]
        ]
        live_layers = (
            layer_dirs
            for commit_path in commit_paths
            for layer_dirs in read_json(self.spark, commit_path)["layers"].values()
        )
        self._own.release(
            keep={
                *commit_paths,
                *(
                    f"{self.path}/{layer_dir}"
                    for layer_dirs in live_layers
                    for layer_dir in layer_dirs
                ),
            }
        )

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id:012d}.json"

    def _last_commit(self, before: int | None) -> dict | None:
        batch_ids = self.batches(before)
        return (
            read_json(self.spark, self._commit_path(batch_ids[-1]))
            if batch_ids
            else None
        )

    def _write(self, batch_id: int, rows: DataFrame) -> LayersByPartition:
        layer_dir = f"{LAYER}={batch_id:012d}_{generate_unique_name()}"
        output_df = rows.hint("rebalance", self.split_by) if self.gathers else rows
        partitions = self._own.write_parts(
            output_df, f"{self.path}/{layer_dir}", self.split_by
        )
        return {partition: [f"{layer_dir}/{partition}"] for partition in partitions}

    def _resolve(self, layers: LayersByPartition, schema: StructType) -> DataFrame:
        """Merge layers, dropping superseded rows. Only keys from delta layers are joined, which are usually few."""
        all_dirs = [
            layer_dir for layer_dirs in layers.values() for layer_dir in layer_dirs
        ]
        delta_dirs = [
            layer_dir for layer_dirs in layers.values() for layer_dir in layer_dirs[1:]
        ]
        if not all_dirs:
            return self.spark.read.schema(schema).parquet()
        df = self._scan(all_dirs, schema)
        if self.keys and delta_dirs:
            latest_layer_df = (
                self._scan(delta_dirs, schema)
                .groupBy(*self.keys)
                .agg(F.max(LAYER).alias("_newest"))
            )
            # Rebalance so that each side has its own shuffle, which lets AQE split a skewed join key.
            df = df.join(latest_layer_df.hint("rebalance"), list(self.keys), "left")
            df = df.filter(
                F.col("_newest").isNull() | (F.col(LAYER) == F.col("_newest"))
            )
        return df.select(*schema.names)

    def _scan(self, layer_dirs: list[str], schema: StructType) -> DataFrame:
        schema_with_layer = StructType([*schema, StructField(LAYER, StringType())])
        reader = self.spark.read.schema(schema_with_layer).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{layer_dir}" for layer_dir in layer_dirs))
