import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.support import as_if_large
from wardbook.jobs.warehouse import Warehouse
from wardbook.session import build_local_session
from wardbook.sources.folders import Folder

# Each Hypothesis example runs a Spark job, so use few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-XX:+UseParallelGC -Xmn256m",
        "-Duser.timezone=UTC",
        f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
    ]
    session = build_local_session(
        "wardbook-tests",
        cores=8,
        settings={
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.sql.codegen.cache.maxEntries": 2000,
            "spark.sql.warehouse.dir": base_dir / "tables",
            "spark.checkpoint.dir": base_dir / "scratch",
            # A time zone with DST exposes any timestamp arithmetic that does not use pure wall-clock time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, tmp_path / "store")


@pytest.fixture
def warehouse(folder: Folder) -> Warehouse:
    return Warehouse(folder)


@pytest.fixture
def small_hot_keys(spark: SparkSession) -> Iterator[None]:
    with as_if_large(spark):
        yield
