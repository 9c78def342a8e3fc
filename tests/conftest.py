import pytest

from shopledger.session import build_session
from shopledger.sources.tables import Table
from shopledger.sources.warehouse import Warehouse
from tests.awkward import EdgeCaseTableGenerator, write_tables
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "5g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC and with DST to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), daily=False)


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(1).all()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Fail the next write to the named table to simulate the job being killed at that point."""

    def inject_failure(table_name):
        original_replace = Table.replace

        def failing_replace(table, *args, **kwargs):
            if table.layout.name == table_name:
                monkeypatch.setattr(Table, "replace", original_replace)
                raise InterruptedError(f"stopped before writing {table_name}")
            return original_replace(table, *args, **kwargs)

        monkeypatch.setattr(Table, "replace", failing_replace)

    return inject_failure
