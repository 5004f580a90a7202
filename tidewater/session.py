"""Spark session settings and the shared working folder.

Jobs that write intermediate or output data put it under the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by every executor, so a
lost executor never takes written data with it.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import SparkSession

_F = TypeVar("_F", bound=Callable)

#: Settings every tidewater job relies on: UTC wall clock, adaptive execution
#: (runtime partition coalescing, skew-join splitting, broadcast conversion from
#: measured sizes), Arrow for the few pandas-backed steps, in batches that stay small
#: also with long texts, and the last value of a key
#: that a JSON object repeats.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

#: Settings applied when tidewater builds the session itself: no web UI server.
BUILD_CONF = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **BUILD_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime-settable part of :data:`DEFAULT_CONF` to a live session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def job(fn: _F) -> _F:
    """Mark a function of (spark, ...) as a job: it runs with :data:`DEFAULT_CONF`."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_defaults(spark)
        return fn(spark, *args, **kwargs)

    return run


def exact_names(fn: _F) -> _F:
    """Mark a job whose columns are named by its data: names that differ only in case are
    different columns while it runs."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get("spark.sql.caseSensitive")
        spark.conf.set("spark.sql.caseSensitive", "true")
        try:
            return fn(spark, *args, **kwargs)
        finally:
            spark.conf.set("spark.sql.caseSensitive", before)

    return run


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, with underscores before it until no other column is called that."""
    taken = {t.lower() for t in taken}
    while name in taken:
        name = f"_{name}"
    return name


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When the session names none, a local-mode session (tests, a laptop) gets a
    fresh temporary folder; a cluster session raises, because a machine-local
    folder would lose data with the executor that wrote it.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; tidewater needs a shared folder for its work")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        configured = sc.getCheckpointDir()
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of ``name``."""
    return f"{shared_dir(spark)}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of catalog table ``name`` below the shared folder.

    Tables are registered as external tables at this location, so replacing a
    table never depends on what a previous catalog left in a warehouse folder.
    """
    return f"{shared_dir(spark)}/tables/{name}"
