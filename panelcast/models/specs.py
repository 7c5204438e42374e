"""Model specifications: features, target, training filter and learner."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.ml import Estimator
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.models.boosting import Boosting
from panelcast.schema import TARGET

Learner = Boosting | Estimator


@dataclass(frozen=True, eq=False)
class ModelSpec:
    """Specification of a model, trained on rows where ``train`` is true and the target is not null.

    If ``direction`` is set, the label is binary: whether the target is greater than 0.
    """

    features: Sequence[str]
    train: Column = field(default_factory=lambda: F.lit(True))
    learner: Learner = Boosting()
    target: str = TARGET
    direction: bool = False

    @cached_property
    def trains(self) -> Column:
        """The filter condition that selects training rows."""
        return self.train & F.col(self.target).isNotNull()

    @property
    def label(self) -> Column:
        """The label expression, cast to double."""
        return (F.col(self.target) > 0 if self.direction else F.col(self.target)).cast(
            "double"
        )

    def describe(self) -> list:
        """Return all settings that determine the model as plain Python values."""
        if isinstance(self.learner, Boosting):
            settings = asdict(self.learner)
        else:
            # Include only explicitly set params, because an estimator's default seed varies between processes.
            explicit_params = (
                param for param in self.learner.params if self.learner.isSet(param)
            )
            settings = {
                param.name: str(self.learner.getOrDefault(param))
                for param in explicit_params
            }
        return [
            list(self.features),
            str(self.trains),
            str(self.label),
            type(self.learner).__name__,
            settings,
        ]
