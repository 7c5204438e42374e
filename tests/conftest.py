"""Shared fixtures for the Spark session and test data directories."""

import os

import pyarrow.parquet as pq
import pytest

from panelcast.models import shared_passes
from panelcast.operators.segments import LARGE_GROUP_CONF_KEY
from panelcast.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import TABLES


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture
def setting(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    changed_keys = []

    def set_conf(name, value):
        changed_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of models trained in each pass over the binned rows during a test."""
    model_counts = []
    original_grow_level = shared_passes._grow_level

    def spy_grow_level(blocks, models):
        model_counts.append(len(models))
        original_grow_level(blocks, models)

    monkeypatch.setattr(shared_passes, "_grow_level", spy_grow_level)
    return model_counts


@pytest.fixture(params=["whole", "cut"])
def either_way(request, setting):
    """Run a test twice: with the default config, and with groups of over 24 rows treated as skewed."""
    if request.param == "cut":
        setting(LARGE_GROUP_CONF_KEY, "24")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, tiny_data):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, tiny_data)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, tiny_data):
    """Return a data directory with the config tables unchanged and all other tables empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        table = pq.read_table(f"{tiny_data}/{name}.parquet")
        is_config_table = name in ("feature_sets", "run_configs")
        pq.write_table(
            table if is_config_table else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
