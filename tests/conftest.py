import os
from pathlib import Path

import pytest

from jobtrail.session import build_session
from jobtrail.sources.schemas import TABLE_SCHEMAS
from tests.awkward import EdgeCaseRecordGenerator, to_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession whose time zone has a DST transition within the test data. Results must be unaffected."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Fail on implicit cross joins, including those in a job's intermediate steps.
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("jobtrail tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample records sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return EdgeCaseRecordGenerator(1).tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory, awkward_rows) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a source DataFrame factory: ``table(name, "a b", (1, 2), ...)``. Unlisted columns are null."""

    def make_df(name: str, columns: str = "", *rows: tuple):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        return spark.createDataFrame(to_arrow_table(name, records), TABLE_SCHEMAS[name])

    return make_df


@pytest.fixture
def set_conf(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
