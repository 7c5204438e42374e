"""Spark session configuration tuned for the panel."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CODEGEN_MAX_FIELDS_CONF_KEY = "spark.sql.codegen.maxFields"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site for every column expression is slow on a panel this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Whole-stage codegen on the panel's 41 columns emits one large method that is JIT-compiled late or never.
    CODEGEN_MAX_FIELDS_CONF_KEY: "30",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("panelcast").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for wide schemas, even in sessions not from ``build_session``.

    This only affects performance. An existing limit is respected, and the configuration is restored on exit.
    """
    if spark.conf.get(CODEGEN_MAX_FIELDS_CONF_KEY, None):
        yield
        return
    spark.conf.set(
        CODEGEN_MAX_FIELDS_CONF_KEY, DEFAULT_SPARK_CONF[CODEGEN_MAX_FIELDS_CONF_KEY]
    )
    try:
        yield
    finally:
        spark.conf.unset(CODEGEN_MAX_FIELDS_CONF_KEY)
