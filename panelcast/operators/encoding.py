"""Encode named features as fixed-length numeric vectors for model input."""

import logging
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from panelcast.functions.cleaning import to_indicator, quoted
from panelcast.operators.selection import explode_by_conditions
from panelcast.sources.tables import collect_at_most

log = logging.getLogger(__name__)

MAX_CATEGORIES = 10_000


@dataclass(frozen=True)
class FeatureLayout:
    """Column layout of a feature matrix: numeric features, followed by one-hot encoded categorical features."""

    numeric: tuple[str, ...]
    categories: tuple[tuple[str, str], ...] = ()

    @classmethod
    def union(cls, layouts: Collection[Self]) -> Self:
        """Merge the layouts into one, deduplicating their columns."""
        return cls(
            _deduplicate(name for layout in layouts for name in layout.numeric),
            _deduplicate(pair for layout in layouts for pair in layout.categories),
        )

    @property
    def names(self) -> list[str]:
        """The column names in order, such as ``month`` and ``day_Friday``."""
        return [
            *self.numeric,
            *(f"{feature}_{value}" for feature, value in self.categories),
        ]

    def places_in(self, superset: Self) -> list[int]:
        """Return the index of each of this layout's columns in ``superset``."""
        index_by_column = {
            column: i
            for i, column in enumerate((*superset.numeric, *superset.categories))
        }
        return [index_by_column[column] for column in (*self.numeric, *self.categories)]

    def span(self, feature: str) -> tuple[int, int]:
        """Return the start and exclusive end index of a feature's columns, which are contiguous."""
        source_features = [*self.numeric, *(name for name, _ in self.categories)]
        start = source_features.index(feature) if feature in source_features else 0
        return start, start + source_features.count(feature)

    def flags(self) -> list[Column]:
        """Return the one-hot indicator columns; null and unseen values encode as all zeros."""
        return [
            to_indicator(F.col(quoted(feature)) == value)
            for feature, value in self.categories
        ]

    def vector(self) -> Column:
        """Return the feature vector as an array of doubles, preserving nulls."""
        numeric_sql = ", ".join(f"double({quoted(name)})" for name in self.numeric)
        return F.concat(F.expr(f"array({numeric_sql})"), F.array(*self.flags())).cast(
            "array<double>"
        )


def fit_layout(train_df: DataFrame, features: Sequence[str]) -> FeatureLayout:
    """Fit a layout for ``features`` using the categories found in the training data."""
    return fit_layouts(train_df, [(features, F.lit(True))])[0]


def fit_layouts(
    df: DataFrame, layout_specs: Sequence[tuple[Sequence[str], Column]]
) -> list[FeatureLayout]:
    """Fit one layout per ``(features, training condition)`` pair in a single scan.

    Duplicate features keep their first position. Names that are not numeric or string columns are ignored.
    """
    text_cols = text_features(
        df, (name for features, _ in layout_specs for name in features)
    )
    categories = (
        _collect_categories(df, text_cols, [condition for _, condition in layout_specs])
        if text_cols
        else {}
    )
    return [
        FeatureLayout(
            numeric_features(df, features),
            tuple(
                (name, value)
                for name in text_features(df, features)
                for value in sorted(categories.get((index, name), ()))
            ),
        )
        for index, (features, _) in enumerate(layout_specs)
    ]


def numeric_features(df: DataFrame, features: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct numeric columns in ``features``, preserving order."""
    return _filter_features_by_type(df, features, NumericType)


def text_features(df: DataFrame, features: Iterable[str]) -> tuple[str, ...]:
    """Return the distinct string columns in ``features``, preserving order."""
    return _filter_features_by_type(df, features, StringType)


def align_columns(
    df: DataFrame, schema: StructType, unknown: Collection[str] = ()
) -> DataFrame:
    """Select the schema's columns by name, logging any that are added or dropped.

    Columns missing from ``df`` are filled with 0, or with null if listed in ``unknown``. Targets must be listed there.
    """
    added = [name for name in schema.names if name not in df.columns]
    dropped = [name for name in df.columns if name not in schema.names]
    if added or dropped:
        log.warning(
            "aligned to the training layout: added %s, dropped %s", added, dropped
        )
    defaults = {
        n: F.lit(None if n in unknown else 0).cast(schema[n].dataType) for n in added
    }
    return df.withColumns(defaults).select(*map(quoted, schema.names))


def _collect_categories(
    df: DataFrame, features: Sequence[str], conditions: Sequence[Column]
) -> dict[tuple[int, str], list[str]]:
    values_df = (
        explode_by_conditions(df, conditions, "_member")
        .unpivot("_member", list(map(quoted, features)), "feature", "value")
        .dropna()
        .distinct()
    )
    categories = {}
    for condition_index, feature, value in collect_at_most(
        values_df, MAX_CATEGORIES, "text values to encode"
    ):
        categories.setdefault((condition_index, feature), []).append(value)
    return categories


def _filter_features_by_type(
    df: DataFrame, features: Iterable[str], data_type: type
) -> tuple[str, ...]:
    types = {field.name: field.dataType for field in df.schema}
    return _deduplicate(
        name for name in features if isinstance(types.get(name), data_type)
    )


def _deduplicate(items: Iterable) -> tuple:
    return tuple(dict.fromkeys(items))
