"""Shared Spark session and dataset fixtures."""

import pytest
from cardlake.session import build_session
from tests.samples import make_edge_case_rows, create_small_lake, write_snapshot
from tests.support import sample_folder, run_reference_statement


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # On data this small, the optimising JIT compiler and verbose query plans cost more than they save.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    """Write a snapshot of the smallest sample with malformed, duplicate and skewed rows added to every source."""
    return write_snapshot(
        tmp_path_factory.mktemp("odd"),
        sample_folder("sf0.001"),
        **make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def odd_transactions(odd_snapshot):
    """Return the labelled silver transactions of `odd_snapshot` as dictionaries, for brute-force calculations."""
    return run_reference_statement(odd_snapshot, "labelled_transactions").to_pylist()


@pytest.fixture
def lake(spark, tmp_path):
    """Create a small lake with bronze files only."""
    return create_small_lake(spark, tmp_path / "lake")
