import os
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from shotspark.operators.joins import BROADCAST_BYTES_CONF_KEY
from shotspark.session import build_session
from tests.leagues import make_edge_case_tables, make_degenerate_tables, write_league


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session(local_cores=8, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample league dataset at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_league(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_league(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_league(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def lone_league(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("lone"), **make_degenerate_tables())


@pytest.fixture(scope="session")
def empty_league(tmp_path_factory):
    return write_league(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def league_dir(request):
    """Resolve an indirect test parameter to the matching ``<param>_league`` fixture."""
    return request.getfixturevalue(f"{request.param}_league")


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def without_broadcasts(configured):
    """Disable broadcast joins by treating every lookup table as too large."""
    with configured(
        {BROADCAST_BYTES_CONF_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def remote_folder(spark, tmp_path):
    """Mount ``tmp_path`` at a ViewFS URI that only the Hadoop FileSystem API can open."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/in"
