"""Shared fixtures: one Spark session, and standard, edge-case and empty datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fraudlens.sources.warehouse import Warehouse
from tests import samples

# The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a daylight-saving time zone, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("odd"), samples.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_data_folder(
        tmp_path_factory.mktemp("empty"), {"model_terms": samples.MODEL_TERMS}
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to exercise the large-table join path."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Simulate a killed job by failing one warehouse method call, before or after it runs."""

    def inject_failure(
        method: str, table: str | None = None, after: bool = False
    ) -> None:
        original = getattr(Warehouse, method)

        def fail_once(self: Warehouse, *args: object) -> object:
            if table is not None and args[0] != table:
                return original(self, *args)
            monkeypatch.setattr(Warehouse, method, original)
            if after:
                original(self, *args)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Warehouse, method, fail_once)

    return inject_failure
