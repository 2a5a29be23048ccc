import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from crashline.plans.run import Warehouse
from crashline.sinks.files import Folder
from tests.awkward import make_edge_case_tables
from tests.samples import LARGE_DATA_CONF, write_tables

# A zone with daylight-saving time exposes accidental time zone conversions.
TIME_ZONE = "America/Chicago"

# Tests are too short to benefit from the JVM's optimizing C2 compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.timezone={TIME_ZONE} {FAST_JIT_OPTIONS}",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", TIME_ZONE)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)


@pytest.fixture
def set_option(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(set_option):
    for name, value in LARGE_DATA_CONF.items():
        set_option(name, value)


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that fails a job just before or after it commits to a folder named `table`."""

    @contextmanager
    def inject_failure(table="", after=False):
        original_create_text = Folder.create_text

        def failing_create_text(folder, name, text):
            if after or not folder.location.endswith(table):
                original_create_text(folder, name, text)
            if folder.location.endswith(table):
                raise OSError("the job was stopped")

        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="the job was stopped"
        ):
            patcher.setattr(Folder, "create_text", failing_create_text)
            yield

    return inject_failure
