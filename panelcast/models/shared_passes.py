"""Train multiple gradient-boosted tree models in shared passes over their binned rows.

MLlib runs one job per level of every tree of every model, and aggregates all rows in each. Here one job grows a
level of all models at once: tasks build residual histograms by node, column and bin, and only for the smaller child
of each split, since its sibling follows by histogram subtraction. For regression, the next root histogram is likewise
derived from the smaller leaves. Every tree uses all of its model's rows and columns and the current residuals,
regardless of data size, and the result is an MLlib model.

Long fits avoid the job per level where possible: a model's rows are split across a team of tasks that runs all
passes in a single barrier stage. Both strategies produce the same histograms, and therefore the same trees.
"""

from __future__ import annotations

import gc
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from operator import itemgetter
from types import SimpleNamespace
from typing import Self

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.statistics import exact_mean, population_variance
from panelcast.functions.threads import run_in_threads
from panelcast.models.bins import FeatureBins
from panelcast.models.boosting import LOSSES, Boosting, Node, build_gbt_model
from panelcast.models.held import CachedArray, cache_array, opened
from panelcast.models.inputs import MISSING_SENTINEL, InputSpec
from panelcast.models.levels import (
    MAX_BINS,
    MAX_DEPTH,
    SplitChoice,
    TreeLevel,
    Splits,
    Tree,
    accumulate_histograms,
    merge_histograms,
    to_column_histograms,
    choose_splits,
    init_histograms,
    apply_pending_trees,
    packed,
)
from panelcast.models.model import Model
from panelcast.models.specs import Learner, ModelSpec
from panelcast.models.teams import (
    TeamWorker,
    barrier_slots,
    balance_by_cost,
    run_in_teams,
)
from panelcast.operators.encoding import FeatureLayout, fit_layouts
from panelcast.operators.selection import any_of
from panelcast.sources.folders import (
    FileTracker,
    mounted_path,
    releasing_scratch,
    ensure_checkpoint_dir,
)

BLOCK_ROWS = 2**16
# A task needs enough rows to amortize sending its histograms, but few enough to be cheap to retry.
MIN_TASK_ROWS = 50_000
TASK_ROWS = 2**19
# Maximum number of models whose residuals one task holds; the binned rows are copied for each group.
MODELS_PER_GROUP = 16
# Intervals, in trees, for updating the cached residuals and for checkpointing them to the shared directory.
UPDATE_TREES = 5
CHECKPOINT_TREES = 50
# Interval, in trees, for recomputing the root histogram from all rows so rounding errors don't accumulate.
FRESH_ROOT_TREES = 20
# PySpark's serialized storage levels compress the blocks, so every pass would have to decompress them.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# Merge histograms on the executors first if a pass sends more values than this, not counting two tasks per model.
COLLECTED_SUMS = 2**22
# TCP delays a task's input by 40 ms unless it fills two packets, so every partition starts with a padding block.
PADDING_BYTES = 140_000
# A split gain below this fraction of the target variance is treated as rounding noise.
NOISE_TOLERANCE = 1e-20
# A worker with more GC-tracked objects than this has imported libraries since its last gc.freeze().
TASK_OBJECTS = 20_000
# Starting a team and copying its rows takes seconds, which only pays off for fits with more levels than this.
MIN_TEAM_LEVELS = 64
# Limits on team size (every worker reads all its peers' histograms) and on bytes of bins and residuals per worker.
MAX_TEAM_TASKS = 32
MAX_WORKER_BYTES = 2**28
# Fixed overhead per row, in bytes or the equivalent number of columns to process.
ROW_COST = 10

# Bins indexed by byte and row, plus each model's residuals and, for classifiers, labels encoded as -1 or 1.
Block = tuple[CachedArray, dict[int, tuple[CachedArray, CachedArray | None]]]


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Features (``cells``) and ``labels`` for models that share bins, with each label's count, mean and variance."""

    rows: DataFrame
    n_rows: int
    specs: Sequence[ModelSpec]
    layouts: Sequence[FeatureLayout]
    summaries: Sequence[Row]

    @classmethod
    def of(cls, rows: DataFrame, specs: Sequence[ModelSpec]) -> Self:
        """Build a training set from the rows that at least one spec trains on."""
        rows = rows.filter(any_of(spec.trains for spec in specs))
        labels = [F.when(spec.train, spec.label) for spec in specs]
        names = [f"label_{i}" for i in range(len(specs))]
        label_stats = (
            F.struct(F.count(name), exact_mean(name), population_variance(name))
            for name in names
        )
        n_rows, *summaries = (
            rows.select(*labels).toDF(*names).agg(F.count("*"), *label_stats).first()
        )
        layouts = fit_layouts(rows, [(spec.features, spec.trains) for spec in specs])
        rows = rows.select(
            FeatureLayout.union(layouts).vector().alias("cells"),
            F.array(*labels).alias("labels"),
        )
        return cls(rows, n_rows, specs, layouts, summaries)

    @property
    def layout(self) -> FeatureLayout:
        """The combined feature layout of the ``cells`` column."""
        return FeatureLayout.union(self.layouts)


def supports_shared_passes(learner: Learner) -> bool:
    """Return whether the learner is a boosting config whose bin and leaf indices fit in one byte."""
    return (
        isinstance(learner, Boosting)
        and learner.n_bins <= MAX_BINS
        and learner.depth <= MAX_DEPTH
    )


def can_share_passes(specs: Sequence[ModelSpec]) -> bool:
    """Return whether all specs are supported boosted regressions with identical hyperparameters."""
    learner, *others = {spec.learner for spec in specs} or [None]
    return not others and supports_shared_passes(learner) and learner.loss == "squared"


def fit_with_shared_passes(rows: DataFrame, specs: Sequence[ModelSpec]) -> list[Model]:
    """Fit many models on a single binned copy of their training rows.

    The specs must satisfy ``can_share_passes`` and each have training rows. Every tree is fitted to the
    residuals of the preceding trees' regularized leaf values.
    """
    training_set = TrainingSet.of(rows, specs)
    bins = FeatureBins.at_quantiles(
        training_set.rows, len(training_set.layout.names), specs[0].learner.n_bins
    )
    return _fit_boosted_models([training_set], [bins], TASK_ROWS, penalise_first=True)


def fit_training_sets(tables: Sequence[TrainingSet], task_rows: int) -> list[Model]:
    """Fit all models as specified by their ``Boosting``, binning each training set separately."""
    bin_jobs = [
        partial(
            FeatureBins.at_midpoints,
            table.rows,
            table.n_rows,
            table.specs[0].learner.n_bins,
        )
        for table in tables
    ]
    return (
        _fit_boosted_models(
            tables, run_in_threads(tables[0].rows.sparkSession, bin_jobs), task_rows
        )
        if tables
        else []
    )


class _BoostingState:
    """Training state of one model: its trees so far and the next ``level`` to grow, which is None once finished."""

    def __init__(
        self,
        table: TrainingSet,
        place: int,
        bins: FeatureBins,
        n_parts: int,
        penalise_first: bool,
    ) -> None:
        # Copy the plain values, which can be shipped to executors; the learner's methods can't.
        self.settings = SimpleNamespace(**asdict(table.specs[place].learner))
        self.layout = table.layouts[place]
        self.penalty = self.settings.l2 / LOSSES[self.settings.loss][1]
        self.summary = tuple(table.summaries[place])
        self.bins = bins
        self.n_parts = n_parts
        self.penalise_first = penalise_first
        self.is_logistic = self.settings.loss == "logistic"
        self.n_rows, mean, variance = self.summary
        self.base = 2 * mean - 1 if self.is_logistic else mean
        self.trees: list[tuple[Splits, dict[int, complex]]] = []
        self.totals: dict[int, complex] = {}
        # Histograms of the deepest nodes that have one; between trees, the uncorrected root histogram.
        self.parents: dict[int, np.ndarray] = {}
        self.places = self.layout.places_in(table.layout)
        self.columns = bins.columns_of(self.places)
        fields = [bins.fields[column] for column in self.columns]
        root = TreeLevel(
            fields,
            [],
            [],
            [0],
            False,
            self.settings.min_leaf_rows,
            NOISE_TOLERANCE * variance,
        )
        self.level = root if variance and fields else None
        self.n_levels = self.settings.n_trees * self.settings.depth
        self.n_bytes = self.n_rows * (len(fields) + ROW_COST)

    def take_sums(self, histograms: np.ndarray) -> None:
        """Grow the tree by one level from the histograms of the requested nodes."""
        by_node = dict(
            zip(
                self.level.nodes,
                histograms + self.parents[0] if self.level.correction else histograms,
            )
        )
        for node in filter(None, self.level.nodes):
            by_node[node + 1 if node % 2 else node - 1] = (
                self.parents.pop((node - 1) // 2) - by_node[node]
            )
        self.parents |= by_node
        self.take_choices(zip(by_node, choose_splits(self.level, by_node.values())))

    def take_choices(self, choices: Iterable[tuple[int, SplitChoice]]) -> None:
        """Grow the tree by one level from the split chosen for each active node."""
        splits = self.level.splits + [None] * (len(self.level.splits) + 1)
        next_nodes = []
        for node, (total, split) in choices:
            self.totals[node] = total
            if split:
                splits[node], children = split[:2], {
                    2 * node + 1: split[2],
                    2 * node + 2: total - split[2],
                }
                self.totals |= children
                smaller, larger = sorted(
                    children, key=lambda child: self.totals[child].imag
                )
                if children[larger].imag >= 2 * self.settings.min_leaf_rows:
                    next_nodes += (
                        [smaller] if node in self.parents else [smaller, larger]
                    )
        if next_nodes and len(splits) + 1 < 2**self.settings.depth:
            self.level = self.level._replace(
                splits=splits, nodes=next_nodes, correction=None
            )
        else:
            self._close_tree(splits)

    def roots(self) -> list[Node]:
        """Return the root node of each completed tree."""
        return [self._node(tree_index) for tree_index in range(len(self.trees))]

    def _close_tree(self, splits: Splits) -> None:
        steps = [0.0] * (len(splits) + 1)
        for node, total in sorted(self.totals.items()):
            steps[_leftmost_descendant_index(node, splits)] = self._step(
                len(self.trees), total, self.penalise_first
            )
        pending_trees = [*self.level.recent, (splits, steps)]
        root = self.level._replace(
            recent=pending_trees,
            splits=[],
            nodes=[0],
            is_logistic=self.is_logistic,
            correction=None,
        )
        next_parents = {}
        if self.parents and not self.is_logistic and len(self.trees) % FRESH_ROOT_TREES:
            next_parents[0], correction = self._next_root(splits, steps)
            root = root._replace(correction=correction)
        self.trees.append((splits, self.totals))
        self.totals, self.parents = {}, next_parents
        first_splits, _ = self.trees[0]
        self.level = (
            root
            if any(first_splits) and len(self.trees) < self.settings.n_trees
            else None
        )

    def _next_root(
        self, splits: Splits, steps: Sequence[float]
    ) -> tuple[np.ndarray, Tree]:
        """Return the next tree's uncorrected root histogram and its correction tree.

        The histogram assumes that all rows under each final split received the larger leaf's update. The
        correction tree adjusts the rows in the smaller leaves.
        """
        root_histogram = 0
        corrections = [0.0] * len(steps)
        for node, histogram in self.parents.items():
            leaves = [
                child for child in (2 * node + 1, 2 * node + 2) if child in self.totals
            ] or [node, node]
            leaves.sort(key=lambda leaf: self.totals[leaf].imag)
            smaller, larger = (
                _leftmost_descendant_index(leaf, splits) for leaf in leaves
            )
            root_histogram += histogram
            root_histogram.real -= steps[larger] * histogram.imag
            corrections[smaller] = steps[larger] - steps[smaller]
        return root_histogram, (splits, corrections)

    def _step(self, tree_index: int, total: complex, apply_penalty: bool) -> float:
        penalty = self.penalty if apply_penalty else 0.0
        return (
            (self.settings.learning_rate if tree_index else 1.0)
            * total.real
            / (total.imag + penalty)
        )

    def _node(self, tree_index: int, node: int = 0) -> Node:
        """Build the subtree at ``node``, converting bins to thresholds. The first tree includes the base score."""
        splits, totals = self.trees[tree_index]
        value = (0.0 if tree_index else self.base) + self._step(
            tree_index, totals[node], True
        )
        n_rows = int(totals[node].imag)
        if node >= len(splits) or splits[node] is None:
            return Node(value, n_rows)
        column_index, last_left_bin = splits[node]
        column = self.columns[column_index]
        children = (
            self._node(tree_index, 2 * node + 1),
            self._node(tree_index, 2 * node + 2),
        )
        feature_index = self.places.index(self.bins.sources[column])
        return Node(
            value,
            n_rows,
            feature_index,
            self.bins.edges[column][last_left_bin],
            children,
        )


def _build_model(spark: SparkSession, grown: _BoostingState) -> Model:
    roots, gbt_model = grown.roots(), None
    if roots and roots[0].children:
        gbt_model = build_gbt_model(
            spark, roots, len(grown.layout.names), grown.is_logistic
        )
    return Model(
        InputSpec(grown.layout, MISSING_SENTINEL),
        gbt_model,
        *grown.summary,
        [root.branch() for root in roots],
    )


def _leftmost_descendant_index(node: int, splits: Splits) -> int:
    """Return the index of the node's leftmost descendant in the level below ``splits``, where a leaf's rows land."""
    while node < len(splits):
        node = 2 * node + 1
    return node - len(splits)


def _plan_task_grid(
    n_rows: int, n_models: int, n_cores: int, task_rows: int
) -> tuple[int, int]:
    """Return the number of row partitions and model groups; each combination is one task.

    Every partition sends histograms for every model, so rows are split only to use cores the groups leave idle.
    """
    n_groups = math.ceil(n_models / MODELS_PER_GROUP)
    n_parts = max(
        min(n_rows // MIN_TASK_ROWS, max(n_cores // n_groups, 2)),
        math.ceil(n_rows / task_rows),
    )
    return n_parts, min(max(n_cores // n_parts, n_groups), n_models)


def _fit_boosted_models(
    tables: Sequence[TrainingSet],
    bins: Sequence[FeatureBins],
    task_rows: int,
    penalise_first: bool = False,
) -> list[Model]:
    spark = tables[0].rows.sparkSession
    costs = [sum(n_train for n_train, _, _ in table.summaries) for table in tables]
    offsets = accumulate((len(table.specs) for table in tables), initial=0)

    def init_training(
        table: TrainingSet, table_bins: FeatureBins, cost: int, offset: int
    ) -> tuple[list[_BoostingState], list[RDD]]:
        n_cores = spark.sparkContext.defaultParallelism * cost // sum(costs)
        n_parts, n_groups = _plan_task_grid(
            table.n_rows, len(table.specs), n_cores, task_rows
        )
        models = [
            _BoostingState(table, i, table_bins, n_parts, penalise_first)
            for i in range(len(table.specs))
        ]
        init_params = [
            (offset + i, i, model.base, model.is_logistic)
            for i, model in enumerate(models)
        ]
        blocks = table_bins.blocks(table.rows, n_parts, BLOCK_ROWS)
        groups = (init_params[n::n_groups] for n in range(n_groups))
        return models, [
            blocks.map(partial(_init_residuals, group, folder)).mapPartitions(
                _pad_blocks
            )
            for group in groups
        ]

    ensure_checkpoint_dir(spark)
    with releasing_scratch(spark) as scratch:
        folder = mounted_path(spark, scratch)
        initialized = run_in_threads(
            spark,
            [
                partial(init_training, *args)
                for args in zip(tables, bins, costs, offsets)
            ],
        )
        models = [model for table_models, _ in initialized for model in table_models]
        blocks = spark.sparkContext.union(
            [group for _, groups in initialized for group in groups]
        )
        active_models = {
            model_id: model for model_id, model in enumerate(models) if model.level
        }
        if folder and (
            grid := _plan_team_grid(list(active_models.values()), barrier_slots(spark))
        ):
            _train_in_teams(spark, blocks, active_models, *grid, folder)
        else:
            _train_from_driver(spark, blocks, models, scratch)
    return run_in_threads(
        spark, [partial(_build_model, spark, model) for model in models]
    )


def _plan_team_grid(
    models: Sequence[_BoostingState], n_slots: int
) -> tuple[int, int] | None:
    """Return the number of teams and tasks per team, or None if the fit is too short or too large for teams."""
    if all(model.n_levels <= MIN_TEAM_LEVELS for model in models):
        return None
    max_bytes = max(model.n_bytes for model in models)
    max_size = min(
        max(max(model.n_rows for model in models) // MIN_TASK_ROWS, 1), MAX_TEAM_TASKS
    )
    min_size = max(math.ceil(max_bytes / MAX_WORKER_BYTES), min(max_size, 2))
    if min_size > min(n_slots, MAX_TEAM_TASKS):
        return None
    n_busy_teams = round(sum(model.n_bytes for model in models) / max_bytes)
    size = max(min(n_slots // n_busy_teams, max_size), min_size)
    return min(n_slots // size, len(models)), size


def _train_in_teams(
    spark: SparkSession,
    blocks: RDD,
    models: Mapping[int, _BoostingState],
    n_teams: int,
    size: int,
    folder: str,
) -> None:
    """Train all models to completion in one stage. Only the blocks' file paths are collected to the driver."""
    block_paths = blocks.collect()
    fits = [
        (
            model_id,
            model,
            [
                (bins, *model_arrays[model_id])
                for bins, model_arrays in block_paths
                if model_id in model_arrays
            ],
        )
        for model_id, model in models.items()
    ]
    assignments = balance_by_cost(
        fits, [model.n_bytes * model.n_levels for model in models.values()], n_teams
    )
    for model_id, trees in run_in_teams(
        spark, _train_on_worker, assignments, size, folder
    ):
        models[model_id].trees = trees


def _train_on_worker(
    member: TeamWorker, fit: tuple[int, _BoostingState, list[tuple]]
) -> tuple[int, list]:
    """Train one model, building each level's histograms from this worker's rows.

    All workers in the team merge the same histograms, so they choose the same splits.
    """
    model_id, model, cached_blocks = fit
    used_bytes = sorted({byte for byte, _, _ in model.level.columns})
    blocks = list(_load_worker_blocks(member, cached_blocks, used_bytes))
    model.level = model.level._replace(
        columns=[(used_bytes.index(byte), *rest) for byte, *rest in model.level.columns]
    )
    while model.level:
        blocks = [
            (bins, apply_pending_trees(model.level, bins, residuals), signs)
            for bins, residuals, signs in blocks
        ]
        model.level = level = model.level._replace(recent=[])
        histograms = init_histograms(level)
        for block in blocks:
            accumulate_histograms(histograms, level, *block)
        local_histograms = to_column_histograms(level, histograms)
        model.take_sums(
            merge_histograms(level, member.swap(packed(local_histograms)))
            if member.size > 1
            else local_histograms
        )
    return model_id, model.trees


def _load_worker_blocks(
    member: TeamWorker, cached_blocks: Sequence[tuple], used_bytes: list[int]
) -> Iterator[tuple]:
    """Yield this worker's slice of a model's rows as merged blocks of bins (``used_bytes`` only), residuals and signs."""
    for batch in batched(cached_blocks, member.size):
        slices = []
        for block in batch:
            bins, residuals, signs = map(opened, block)
            row_indices = np.array_split(
                np.flatnonzero(~np.isnan(residuals)), member.size
            )[member.rank]
            selected_bins = np.stack(
                [bins[byte].take(row_indices) for byte in used_bytes]
            )
            slices.append(
                (
                    selected_bins,
                    residuals[row_indices],
                    None if signs is None else signs[row_indices],
                )
            )
        yield tuple(
            None if arrays[0] is None else np.concatenate(arrays, axis=-1)
            for arrays in zip(*slices)
        )


def _train_from_driver(
    spark: SparkSession, blocks: RDD, models: Sequence[_BoostingState], scratch: str
) -> None:
    """Train all models with one job per level. Uses an RDD because query planning would double the cost of a pass."""
    cached_rdds = [blocks.persist(BLOCK_STORAGE_LEVEL)]
    trees_since_checkpoint = 0
    file_tracker = FileTracker(spark)
    # Truncate the lineage, or the plans that built the blocks would be sent to every task of every pass.
    blocks.checkpoint()
    try:
        while active_models := {
            model_id: model for model_id, model in enumerate(models) if model.level
        }:
            n_pending = max(len(model.level.recent) for model in active_models.values())
            if n_pending >= min(UPDATE_TREES, CHECKPOINT_TREES):
                latest_dir = file_tracker.new_folder(scratch)
                folder = mounted_path(spark, latest_dir)
                update = partial(
                    _update_residuals,
                    {
                        model_id: model.level
                        for model_id, model in active_models.items()
                    },
                    folder,
                )
                cached_rdds.append(
                    cached_rdds[-1]
                    .mapPartitions(update)
                    .mapPartitions(_pad_blocks)
                    .persist(BLOCK_STORAGE_LEVEL)
                )
                for model in active_models.values():
                    model.level = model.level._replace(recent=[])
                trees_since_checkpoint += n_pending
                # Old residual files can be deleted only if no lost partition would be recomputed from them.
                if folder or trees_since_checkpoint >= CHECKPOINT_TREES:
                    cached_rdds[-1].checkpoint()
                    trees_since_checkpoint = 0
            _grow_level(cached_rdds[-1], active_models)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
                file_tracker.release(keep=[latest_dir])
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _grow_level(blocks: RDD, models: Mapping[int, _BoostingState]) -> None:
    """Grow every model by one level in one pass. For single-partition models, only the splits are collected."""
    levels = {model_id: model.level for model_id, model in models.items()}
    complete = {model_id for model_id, model in models.items() if model.n_parts == 1}
    results = blocks.mapPartitions(partial(_compute_histograms, levels, complete))
    results_by_model = defaultdict(list)
    if (
        sum(max(model.n_parts - 2, 0) * model.level.n_sums for model in models.values())
        > COLLECTED_SUMS
    ):
        results = results.partitionBy(len(models), list(models).index)
        results = results.mapPartitions(partial(_merge_task_results, levels, complete))
    for model_id, result in blocks.context.runJob(
        results, iter, range(results.getNumPartitions())
    ):
        results_by_model[model_id].append(result)
    for model_id, parts in results_by_model.items():
        if model_id in complete:
            models[model_id].take_choices(zip(levels[model_id].nodes, *parts))
        else:
            models[model_id].take_sums(merge_histograms(levels[model_id], parts))


def _merge_task_results(
    levels: Mapping[int, TreeLevel], complete: set[int], results: Iterable[tuple]
) -> Iterator[tuple]:
    """Merge the results of all tasks for one model as they arrive."""
    for model_id, group in groupby(results, itemgetter(0)):
        parts = map(itemgetter(1), group)
        yield model_id, (
            next(parts)
            if model_id in complete
            else packed(merge_histograms(levels[model_id], parts))
        )


def _init_residuals(
    starts: Sequence[tuple[int, int, float, bool]],
    folder: str | None,
    block: tuple[np.ndarray, np.ndarray],
) -> Block:
    (bins, labels), model_arrays = block, {}
    for model_id, label_index, base_score, is_logistic in starts:
        target = 2 * labels[label_index] - 1 if is_logistic else labels[label_index]
        valid_targets = target[~np.isnan(target)]
        if is_logistic and (np.abs(valid_targets) != 1).any():
            raise ValueError("the logistic loss needs a target of 0 or 1")
        if len(valid_targets):
            signs = (
                cache_array(np.where(target > 0, 1, -1).astype(np.int8), folder)
                if is_logistic
                else None
            )
            model_arrays[model_id] = (cache_array(target - base_score, folder), signs)
    return cache_array(bins, folder), model_arrays


def _pad_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    yield np.zeros(PADDING_BYTES, np.uint8), {}
    yield from blocks


def _update_residuals(
    levels: Mapping[int, TreeLevel], folder: str | None, blocks: Iterable[Block]
) -> Iterator[Block]:
    """Apply the pending trees to each block's residuals and drop finished models."""
    for cached_bins, model_arrays in blocks:
        bins = opened(cached_bins)
        updated_arrays = {
            model_id: (
                cache_array(
                    apply_pending_trees(levels[model_id], bins, opened(residuals)),
                    folder,
                ),
                signs,
            )
            for model_id, (residuals, signs) in model_arrays.items()
            if model_id in levels
        }
        if updated_arrays:
            yield cached_bins, updated_arrays


def _compute_histograms(
    levels: Mapping[int, TreeLevel], complete: set[int], blocks: Iterable[Block]
) -> Iterator[tuple]:
    """Yield each model's histograms by node, column and bin, or its chosen splits if it is in ``complete``."""
    # Workers run GC after every task, which takes as long as the task itself if it has to scan library objects.
    if len(gc.get_objects()) > TASK_OBJECTS:
        gc.freeze()
    histograms = {}
    for cached_bins, model_arrays in blocks:
        bins = opened(cached_bins)
        for model_id in model_arrays.keys() & levels.keys():
            level = levels[model_id]
            if model_id not in histograms:
                histograms[model_id] = init_histograms(level)
            accumulate_histograms(
                histograms[model_id], level, bins, *map(opened, model_arrays[model_id])
            )
    for model_id in list(histograms):
        column_histograms = to_column_histograms(
            levels[model_id], histograms.pop(model_id)
        )
        yield model_id, (
            choose_splits(levels[model_id], column_histograms)
            if model_id in complete
            else packed(column_histograms)
        )
