"""Single-pass approximations, with known error, of statistics that need a full sort to compute exactly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import month_start
from panelcast.schema import DATE, ENTITY

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
TRAILING_MONTHS = 12


def estimate_percentiles(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Estimate percentiles 0 to 100 for each column with non-null values; the min and max are exact."""
    probabilities_sql = ", ".join(f"{pct / 100}D" for pct in range(1, 100))
    estimates = F.expr(
        f"percentile_approx(value, array({probabilities_sql}), {QUANTILE_ACCURACY})"
    )
    percentiles = F.concat(F.array(F.min("value")), estimates, F.array(F.max("value")))
    return (
        df.unpivot([], list(value_cols), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count("*").alias("n_values"), percentiles.alias("cuts"))
        .select(
            "column_name", "n_values", F.posexplode("cuts").alias("pct", "cut_value")
        )
        .select("column_name", "pct", "n_values", "cut_value")
    )


def estimate_monthly_coverage(
    df: DataFrame, families: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute row counts and approximate distinct entity counts per score family and month.

    The trailing 12-month estimate merges the monthly HLL sketches, so the input is scanned only once.
    """
    family_labels = [
        F.when(F.coalesce(*score_cols).isNotNull(), name)
        for name, score_cols in families.items()
    ]

    def build_hll_sketch(*keys: str):
        # Hash first so that empty ids are counted; a sketch of strings would ignore them.
        return F.hll_sketch_agg(F.xxhash64(*keys), DISTINCT_PRECISION)

    monthly_df = (
        df.select(DATE, ENTITY, F.explode(F.array(*family_labels)).alias("family"))
        .filter(F.col("family").isNotNull())
        .groupBy("family", month_start(DATE).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            build_hll_sketch(ENTITY).alias("entities"),
            F.hll_sketch_estimate(build_hll_sketch(ENTITY, DATE)).alias(
                "approx_entity_days"
            ),
        )
        .withColumn("approx_entities", F.hll_sketch_estimate("entities"))
    )
    monthly_cols = ("n_rows", "approx_entities", "approx_entity_days")
    return (
        monthly_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_MONTHS - 1)))
        )
        .groupBy("family", F.add_months("month", "age").alias("month_start"))
        .agg(
            *(
                F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
                for name in monthly_cols
            ),
            F.hll_sketch_estimate(F.hll_union_agg("entities")).alias(
                "approx_entities_12m"
            ),
        )
        .filter(F.col("n_rows").isNotNull())
    )
