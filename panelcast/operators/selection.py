"""Train/test row selection by year, SQL rule or random split."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from panelcast.functions.draws import seeded_uniform
from panelcast.schema import ROW_ID, TARGET, YEAR

TEST_FRACTION = 0.25

INTEGER_PATTERN = re.compile(r"\s*[+-]?0*[0-9]{1,9}\s*")
# Errors caused by the rule itself: invalid values (SQLSTATE class 22), raised errors (P0), invalid patterns.
RULE_ERROR_PATTERN = re.compile(
    r"SQLSTATE: (22|P0)|(PatternSyntax|Arithmetic|IllegalArgument|NumberFormat)Exception"
)
STORAGE_ERROR_PATTERN = re.compile(r"FAILED_READ_FILE|java\.io\.\w+Exception")

Years = Iterable[str | int | None] | None


class InvalidRuleError(ValueError):
    """Raised when a selection rule cannot be applied to the panel."""


def in_years(years: Years) -> Column:
    """Return a predicate matching the given years, compared as integers; non-integer entries are ignored."""
    valid_years = {
        int(year) for year in years or () if INTEGER_PATTERN.fullmatch(str(year))
    }
    return F.col(YEAR).isin(sorted(valid_years))


def labelled_in_years(years: Years, target: str = TARGET) -> Column:
    """Return a predicate matching rows in the given years with a non-null target."""
    return in_years(years) & F.col(target).isNotNull()


def parse_rule(panel: DataFrame, rule: str) -> Column:
    """Parse a SQL predicate on the panel's columns, raising ``InvalidRuleError`` if it is invalid.

    The predicate must be deterministic and depend only on the current row, which excludes random
    functions, subqueries and Java method calls. It is evaluated eagerly on the columns it references,
    so data-dependent errors surface here rather than in a job shared with other rules. Errors
    reading the panel propagate unchanged.
    """
    try:
        condition = F.expr(rule)
        if [field.dataType for field in panel.select(condition).schema] != [
            BooleanType()
        ]:
            raise InvalidRuleError(f"{rule!r} is not a condition")
        filtered_df = panel.filter(condition)
        plan = filtered_df._jdf.queryExecution().analyzed()
        if (
            plan.subqueries().nonEmpty()
            or not plan.expressions().head().deterministic()
        ):
            raise InvalidRuleError(f"{rule!r} depends on more than the row")
        filtered_df.count()
    except (PySparkException, Py4JJavaError) as error:
        message = f"{type(error).__name__}: {error}"
        if STORAGE_ERROR_PATTERN.search(message) or not (
            isinstance(error, AnalysisException) or RULE_ERROR_PATTERN.search(message)
        ):
            raise
        cause = str(getattr(error, "java_exception", error)).strip().splitlines()[0]
        raise InvalidRuleError(f"{rule!r} fails: {cause}") from error
    return condition


def build_split_condition(
    panel: DataFrame, rule: str | None, years: Years, target: str = TARGET
) -> Column:
    """Return the parsed rule if one is given, otherwise a predicate for labelled rows in ``years``."""
    return parse_rule(panel, rule) if rule else labelled_in_years(years, target)


def held_out(
    seed: int, test_fraction: float = TEST_FRACTION, key: str = ROW_ID
) -> Column:
    """Return a predicate matching the test set of a seeded random split."""
    return seeded_uniform(seed, key) < test_fraction


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def explode_by_conditions(
    df: DataFrame, conditions: Sequence[Column], index_col: str
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's index in ``index_col``.

    Overlapping selections share a single scan, which still filters out rows that match no condition.
    """
    indexes = F.array(*(F.when(condition, i) for i, condition in enumerate(conditions)))
    matched_df = df.filter(any_of(conditions)).withColumn(
        index_col, indexes.cast("array<int>")
    )
    return matched_df.withColumn(index_col, F.explode_outer(index_col)).filter(
        F.col(index_col).isNotNull()
    )


def select_by_index(index: Column | str, options: Sequence, data_type: str) -> Column:
    """Return the literal or column at ``index`` in ``options``, cast to the SQL type ``data_type``."""
    return F.get(F.array(*map(F.lit, options)).cast(f"array<{data_type}>"), index)
