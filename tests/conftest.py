"""Shared Spark session and archive fixtures."""

import os

import pyarrow.parquet as pq
import pytest

from quotelake.session import build_session, default_settings
from quotelake.sources.archive import TABLE_NAMES, table_path
from tests.awkward_archive import write_edge_case_archive
from tests.support import LARGE_DATA_CONF

# Tests run many tiny jobs, so tune for fast compilation and minimal subprocess overhead.
_FAST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g "
        "-Djdk.lang.Process.launchMechanism=vfork"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session whose time zone enters DST within the sample data; results must not change."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("quotelake tests", settings | _FAST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with default_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_archive():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_archive(folder)
    return folder


@pytest.fixture
def awkward_archive(awkward_folder, as_if_large):
    return awkward_folder


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory, awkward_folder):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_NAMES:
        schema = pq.read_schema(table_path(awkward_folder, name))
        pq.write_table(schema.empty_table(), table_path(folder, name))
    return folder


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)
