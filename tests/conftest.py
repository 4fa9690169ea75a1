from __future__ import annotations

import os
import random
import threading
import uuid

import pytest

from ridemill.session import build_session, overriding
from ridemill.sources.database import URL_SETTING, Database
from ridemill.sources.store import Store
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The DST gap on 2024-03-10 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory) -> str:
    """Create a data folder with the sample tables plus handcrafted edge-case rows."""
    return odd_tables.extend(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    return odd_tables.create_data_dir_from_rows(
        sample_dir, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture
def tables(sample_dir, tmp_path_factory):
    """Return a factory that builds a data folder from rows per table; other tables are empty."""
    return lambda **rows: odd_tables.create_data_dir_from_rows(
        sample_dir, tmp_path_factory.mktemp("tables"), **rows
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def database(spark):
    """Configure the session to use an in-memory Derby database in the test JVM."""
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    spark.conf.set(URL_SETTING, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    yield Database.from_configuration(spark)
    spark.conf.unset(URL_SETTING)


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by unregistering one map output from every shuffle."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    rng = random.Random(1)
    affected_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - affected_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    outputs = status.get().mapStatuses()
                    map_index = rng.randrange(len(outputs))
                    tracker.unregisterMapOutput(
                        shuffle_id, map_index, outputs[map_index].location()
                    )
                    affected_ids.add(shuffle_id)

    fault_injector = threading.Thread(target=drop_map_outputs, args=[get_shuffle_ids()])
    fault_injector.start()
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
    stop_event.set()
    fault_injector.join()
    assert affected_ids
