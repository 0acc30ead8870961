"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import awkward, samples
from tiffin.session import STARTUP_SETTINGS, configure_session, settings
from tiffin.sources.inputs import Inputs
from tiffin.storage.warehouse import Warehouse
from tiffin.tables import COURIERS, DELIVERIES, STAGED_DELIVERIES, Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield configure_session(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the generated tables, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse whose path needs escaping in a URI."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture(scope="session")
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a table definition or schema."""

    def make_df(schema: Table | str, rows: Sequence[Sequence] = ()) -> DataFrame:
        return spark.createDataFrame(
            samples.make_arrow_table(schema, rows), samples.to_ddl(schema)
        )

    return make_df


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case dataset as input tables and return their directory."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.ROWS_BY_TABLE
    )


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def stop_after_writing(monkeypatch) -> Callable[[Table], None]:
    """Return a helper that makes the next write to a table raise after its files are written."""

    def inject_failure(target_table: Table) -> None:
        original_write = Warehouse.write

        def write_then_raise(self, table, *args, **kwargs):
            original_write(self, table, *args, **kwargs)
            if table.name == target_table.name:
                monkeypatch.setattr(Warehouse, "write", original_write)
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(Warehouse, "write", write_then_raise)

    return inject_failure


@pytest.fixture(scope="session")
def inputs(spark, awkward_dir) -> Inputs:
    """Return the edge-case dataset as job inputs."""
    return Inputs(spark, awkward_dir)


@pytest.fixture(scope="session")
def stocked_warehouse(spark, inputs, tmp_path_factory) -> Callable[[], Warehouse]:
    """Return a factory for warehouses seeded with edge-case staging, courier and fact tables."""

    def make_warehouse() -> Warehouse:
        new_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        for table in (STAGED_DELIVERIES, COURIERS, DELIVERIES):
            new_warehouse.adopt(table, inputs.location(table))
        return new_warehouse

    return make_warehouse
