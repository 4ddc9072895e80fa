import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from marginbook.catalog import LineCatalog
from marginbook.session import session_builder
from marginbook.sources.layout import BROADCAST_SETTING
from marginbook.sources.tables import read_catalog
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        session_builder("tests").master("local[*]").config("spark.driver.memory", "6g")
    )
    session = builder.config("spark.sql.shuffle.partitions", "8").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-scale execution on small inputs: salted joins, many partitions and batches."""
    settings = {
        BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, Path(small))
    return str(data_dir)


@pytest.fixture(scope="session")
def catalog(spark: SparkSession, small: str) -> LineCatalog:
    return read_catalog(spark, small)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)
