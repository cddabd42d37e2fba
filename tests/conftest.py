from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from boxledger.session import SHORT_LOCAL_RUN_SETTINGS, build_session
from tests.support.tables import as_if_large

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.01,awkward,empty",
        help="What to run the plans on: folders in TEST_DATA_DIR, and the built-in sets `awkward` and `empty`.",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("tables")),
        # Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", {**SHORT_LOCAL_RUN_SETTINGS, **spark_conf})
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
