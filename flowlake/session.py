"""Spark session configuration and concurrent execution of independent jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# The JVM does not JIT-compile methods larger than 8,000 bytes. Whole-stage codegen over 50 to 90
# string columns exceeds that limit, so the code would be interpreted and run several times slower.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(app_name: str = "flowlake") -> SparkSession:
    """Get or create a session; the master and resources come from ``spark-submit``."""
    return tune_session(
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Capturing the call site of each column expression doubles the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def tune_session(spark: SparkSession) -> SparkSession:
    """Tune the session for wide rows without changing results or overriding explicit settings."""
    for key, value in _filter_unset_settings(spark, _WIDE_ROW_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def with_isolated_session(
    df: DataFrame, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> DataFrame:
    """Return ``df`` in a cloned session, applying ``overrides`` and, for unset keys, ``defaults``.

    The caller's session is not modified, so jobs in other threads never see these settings.
    """
    spark = df.sparkSession
    isolated_session = spark.newSession()
    view_name = f"handover_{uuid.uuid4().hex}"
    inherited_conf = dict(
        spark.conf.getAll.items() - isolated_session.conf.getAll.items()
    )
    for key, value in inherited_conf.items():
        try:
            isolated_session.conf.set(key, value)
        except AnalysisException as error:
            # Reusing an existing session can leave immutable application-level settings in it.
            if not error.getCondition().startswith("CANNOT_MODIFY"):
                raise
    for key, value in {**_filter_unset_settings(spark, defaults), **overrides}.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent jobs concurrently to use cores that would otherwise be idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
        return [future.result() for future in futures]


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
