import os

import pytest

from tests.awkward import write_edge_case_archive
from tests.support import CLUSTER_LIKE_CONF, write_archive
from tunelens.session import session_builder, settings


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = (
        session_builder("tunelens-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    """Force cluster-scale query plans on small data: no broadcast joins and many partitions."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"))
