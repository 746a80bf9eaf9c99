"""Spark session and dataset fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ordermart.session import build_session
from tests import shops
from tests.support import write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with midnight DST gaps, to catch time-zone-dependent results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spread(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins and partition coalescing disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="module")
def side_by_side(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Run a parametrized test's selected cases concurrently, since each mostly waits on Spark query planning.

    The test passes its own ``request`` and a factory that builds a check from a case's parameters.
    """
    futures: dict[str, Future] = {}

    def run_case(
        case_request: pytest.FixtureRequest,
        make_check: Callable[..., Callable[[], object]],
    ) -> None:
        for item in request.session.items:
            if item.function is case_request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(make_check(**item.callspec.params))
        futures[case_request.node.nodeid].result()

    pool = ThreadPoolExecutor(max_workers=5)
    yield run_case
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **shops.generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), state_regions=shops.REGIONS)
