"""Default train/test periods and model hyperparameters."""

from dataclasses import replace

from panelcast.models.boosting import Boosting

TRAIN_YEARS = ("2010", "2011", "2012", "2013")
TEST_YEARS = ("2014",)

# Standard gradient boosting hyperparameters, not tuned on any data. Test runs add L2 regularisation.
FORECAST_SETTINGS = Boosting()
TEST_SETTINGS = replace(FORECAST_SETTINGS, l2=0.5)
DIRECTION_SETTINGS = replace(FORECAST_SETTINGS, loss="logistic")

# Smaller configurations for jobs that compare many models.
SMALL_REGRESSOR = Boosting(n_trees=120, depth=4)
SMALL_CLASSIFIER = replace(SMALL_REGRESSOR, loss="logistic")
