from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricetrail.session import get_session
from tests.support.odd_office import make_edge_case_office
from tests.support.office import Office, make_clean_office, make_dirty_office
from tests.support.results import assert_scalable, watching_plans

# Tests spend more time planning than executing, so using only the C1 JIT compiler is fastest.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "pricetrail-tests",
        {
            # Allow one retry per task so that tests can inject failures.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            # Share compiled code across the many sessions that the tests create.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def scalable_steps() -> Iterator[None]:
    """Assert in every test that each checkpointed or written DataFrame has a scalable plan."""
    with watching_plans(assert_scalable):
        yield


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Shared sample dataset: a few months of releases, with data quality issues in the latest."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables covering every edge case that the schemas allow."""
    return make_edge_case_office().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return Office().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tidy_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small, clean tables that pass every check."""
    return make_clean_office().write(tmp_path_factory.mktemp("tidy"))


@pytest.fixture(scope="session")
def untidy_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The clean tables with null and duplicate keys and lines added."""
    return make_dirty_office().write(tmp_path_factory.mktemp("untidy"))
