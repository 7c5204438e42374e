"""Teams of barrier tasks that each hold a slice of the rows across iterations and exchange histograms after each.

Starting a Spark job takes several times as long as aggregating a tree level, and Spark's ``allGather`` is slower
still. The tasks in a team therefore exchange small files through the shared directory, which must be mounted.
"""

import os
import pickle
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark import BarrierTaskContext
from pyspark.sql import SparkSession

# The polling interval, as a fraction of the time already spent waiting.
POLL_BACKOFF_RATIO = 0.05
MIN_POLL_SECONDS = 1e-4
MAX_WAIT_SECONDS = 1800


@dataclass
class TeamWorker:
    """One worker in a team of ``size`` tasks that communicate through files in ``folder``."""

    rank: int = 0
    size: int = 1
    folder: Path | None = None
    step: int = 0

    def swap[T](self, payload: T) -> list[T]:
        """All-gather: publish ``payload`` and return every worker's payload for this step, ordered by rank."""
        file_names = [f"{self.step}-{rank}" for rank in range(self.size)]
        temp_path = self.folder / f"draft-{self.rank}"
        temp_path.write_bytes(pickle.dumps(payload, pickle.HIGHEST_PROTOCOL))
        temp_path.rename(self.folder / file_names[self.rank])
        payloads = [
            payload if rank == self.rank else self._read(name)
            for rank, name in enumerate(file_names)
        ]
        # Safe to delete: every worker has published this step, so it has read all files from the previous one.
        if self.step:
            (self.folder / f"{self.step - 1}-{self.rank}").unlink()
        self.step += 1
        return payloads

    def _read(self, name: str):
        start = time.monotonic()
        # A network file system may cache negative lookups, but it revalidates directory listings.
        while name not in os.listdir(self.folder):
            elapsed = time.monotonic() - start
            if elapsed > MAX_WAIT_SECONDS:
                raise TimeoutError(f"no task wrote {self.folder / name}")
            time.sleep(max(POLL_BACKOFF_RATIO * elapsed, MIN_POLL_SECONDS))
        return pickle.loads((self.folder / name).read_bytes())


def barrier_slots(spark: SparkSession) -> int:
    """Return the maximum number of concurrent barrier tasks; 0 under dynamic allocation, where Spark rejects them."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    context = spark.sparkContext._jsc.sc()
    return context.maxNumConcurrentTasks(
        context.resourceProfileManager().defaultResourceProfile()
    )


def balance_by_cost[T](
    items: Sequence[T], costs: Sequence[float], n_teams: int
) -> list[list[T]]:
    """Balance items across teams by greedily assigning the costliest remaining item to the least-loaded team."""
    assignments = [[] for _ in range(n_teams)]
    loads = [0.0] * n_teams
    for item, cost in sorted(zip(items, costs), key=lambda pair: -pair[1]):
        least_loaded = loads.index(min(loads))
        assignments[least_loaded].append(item)
        loads[least_loaded] += cost
    return assignments


def run_in_teams[T, R](
    spark: SparkSession,
    func: Callable[[TeamWorker, T], R],
    assignments: Sequence[Sequence[T]],
    size: int,
    folder: str,
) -> list[R]:
    """Apply ``func`` to each item and return the results in arbitrary order.

    All ``size`` workers in the team assigned to an item must compute the same result.
    """
    tasks = spark.sparkContext.parallelize(
        range(len(assignments) * size), len(assignments) * size
    )
    if size == 1:
        return (
            tasks.flatMap(assignments.__getitem__)
            .map(partial(func, TeamWorker()))
            .collect()
        )
    results = tasks.barrier().mapPartitions(
        lambda _: _run_worker(func, assignments, size, folder)
    )
    # Spark retries a failed barrier stage only if a shuffle follows it.
    return results.repartition(len(assignments)).collect()


def _run_worker[T, R](
    func: Callable[[TeamWorker, T], R],
    assignments: Sequence[Sequence[T]],
    size: int,
    folder: str,
) -> Iterator[R]:
    context = BarrierTaskContext.get()
    team_id, rank = divmod(context.partitionId(), size)
    attempt_id = min(context.allGather(uuid.uuid4().hex))
    worker = TeamWorker(rank, size, Path(folder, f"{attempt_id}-{team_id}"))
    worker.folder.mkdir(exist_ok=True)
    for item in assignments[team_id]:
        result = func(worker, item)
        if not rank:
            yield result
