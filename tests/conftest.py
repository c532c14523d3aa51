import os
from itertools import count

import pytest
from pyspark.sql import SparkSession

from kilnbook.operators import skew
from kilnbook.sources.database import embedded_database
from kilnbook.sources.datasets import DATASET_SCHEMAS
from kilnbook.sources.folder_table import FileTable
from kilnbook.sources.tables import get_customers_table, get_readings_table
from tests.support.frames import to_arrow, write_datasets
from tests.support.odd_data import generate_skewed_datasets, generate_edge_case_datasets


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST gap on 2026-03-08, which exposes any step that treats wall-clock times as instants.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and either a schema or a dataset name."""

    def create_dataframe(rows, schema):
        schema = DATASET_SCHEMAS.get(schema, schema)
        return spark.createDataFrame(to_arrow(rows, schema), schema)

    return create_dataframe


@pytest.fixture(scope="session")
def data_root():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("odd"), generate_edge_case_datasets())


@pytest.fixture(scope="session")
def hot_data(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("hot"), generate_skewed_datasets())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(DATASET_SCHEMAS, [])
    )


@pytest.fixture(params=["small_data", "odd_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="session")
def database(spark, tmp_path_factory):
    return embedded_database(spark, f"{tmp_path_factory.mktemp('derby')}/database")


@pytest.fixture(scope="session")
def table_names():
    return (f"table_{number}" for number in count())


@pytest.fixture(params=["folder", "database"])
def place(request, work, table_names):
    """Return a table's ``(location, database)`` for each storage backend. The database is None for file tables."""
    if request.param == "folder":
        return f"{work}/table", None
    return next(table_names), request.getfixturevalue("database")


@pytest.fixture
def readings(spark, place):
    return get_readings_table(spark, *place)


@pytest.fixture
def customers(spark, place):
    return get_customers_table(spark, *place)


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that injects a failure after a job's first write to each table and restarts it until it completes."""
    original_write = FileTable.replace_partitions

    def run_with_restarts(job):
        failed_paths = set()

        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if table.path not in failed_paths:
                failed_paths.add(table.path)
                raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(FileTable, "replace_partitions", write_then_fail)
            while True:
                try:
                    return job()
                except Exception as error:
                    if "stopped for the test" not in str(error):
                        raise

    return run_with_restarts


@pytest.fixture
def small_keys_are_hot(monkeypatch):
    """Lower the hot key threshold so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
