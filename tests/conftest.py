"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests import awkward
from tests.support import TABLES
from tillsight.session import build_session
from tillsight.sources.tables import order_lines

# Every Hypothesis example launches Spark jobs, so limit the number of examples and disable shrinking.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", {**spark_conf, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for name, df in awkward.make_edge_case_tables(spark).items():
        df.repartition(3).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(spark, small_folder, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        spark.read.parquet(f"{small_folder}/{name}.parquet").limit(0).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="session")
def lines(spark, small_folder):
    return order_lines(spark, small_folder)
