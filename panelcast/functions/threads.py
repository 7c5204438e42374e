"""Concurrent Spark job submission from a thread pool."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_threads[T](
    spark: SparkSession, funcs: Sequence[Callable[[], T]], n_threads: int | None = None
) -> list[T]:
    """Run the callables on ``n_threads`` threads (default: one per cluster core) and return their results in order."""
    with ThreadPoolExecutor(n_threads or spark.sparkContext.defaultParallelism) as pool:
        return list(
            pool.map(
                lambda func: func(),
                [inheritable_thread_target(spark)(func) for func in funcs],
            )
        )
