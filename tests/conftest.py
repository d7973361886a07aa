import pytest

from smeltery.session import build_session
from tests import awkward_tables
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession tuned for tiny inputs, in a daylight-saving time zone to expose UTC assumptions."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.driver.memory": "6g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty raw data directories."""
    return request.getfixturevalue(request.param)
