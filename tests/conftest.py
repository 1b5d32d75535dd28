from __future__ import annotations

import pytest

from filefeed.scratch import scratch_scope
from filefeed.session import build_session
from filefeed.sinks.tables import Run
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import sample_dir


@pytest.fixture(scope="session")
def session():
    conf = {
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Limit AQE coalescing so that groups are split across partitions even for small inputs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    # Allow one retry per task, as would happen after executor loss.
    spark = build_session("local[4,2]", conf)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def run(spark, tmp_path) -> Run:
    return Run(spark, str(tmp_path / "job"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the sample tables with edge-case rows appended."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(sample_dir("sf0.01"), tables_dir)
    return str(tables_dir)
