"""Shared pytest fixtures for the Spark session and test data directories."""

import json
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flowlake.queries.catalog import named_queries
from flowlake.session import tune_session
from flowlake.sources.lake import Lake
from tests.comparing import collect_dicts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a zone far from UTC to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield tune_session(session)
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return the path to a sample dataset large enough to evaluate estimates and models."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def start_queries(spark):
    """Yield a function that runs named queries concurrently and returns futures of their rows."""
    queries = named_queries()
    pool = ThreadPoolExecutor(4)

    def run_query(name, path):
        return collect_dicts(queries[name](spark, path))

    yield lambda names, path: {
        name: pool.submit(run_query, name, path) for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lake in a temporary directory."""
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config, restoring it after the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that groups span partitions, as they would at scale."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def rows_shuffled_by(spark, tmp_path_factory):
    """Return a function that runs a job and sums its shuffle records written from the event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")

    def count_shuffle_records(job):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "job").read_bytes().splitlines())
        tasks = (event["Task Metrics"] for event in events if "Task Metrics" in event)
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        )

    return count_shuffle_records


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})
