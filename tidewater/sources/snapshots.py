"""Stamped CSV snapshots of feed records, their metadata, and finding the newest.

A snapshot is named ``<prefix>_<yyyyMMdd_HHmmss>`` after its run time. A single
snapshot is a folder of that name holding one headed CSV file, with a JSON
sidecar ``<name>_metadata``; a run with nothing to write leaves only
``error_log_<stamp>``. Many snapshots from one job are written by partitioned
writes (folders ``snapshot=<name>``), with a sidecar for each that also lists its
fields.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.json import field
from tidewater.session import free_name
from tidewater.sources.csv import read_csv, write_csv

#: Columns of a snapshot's metadata sidecar or error log.
METADATA_SCHEMA = "status string, filename string, rows bigint, columns int, timestamp string, source string"

STAMP_FORMAT = "%Y%m%d_%H%M%S"
STAMP_PATTERN = "yyyyMMdd_HHmmss"


def snapshot_name(prefix: str, run_time: dt.datetime) -> str:
    return f"{prefix}_{run_time.strftime(STAMP_FORMAT)}"


def write_snapshot(records: DataFrame, folder: str, prefix: str, source: str,
                   run_time: dt.datetime) -> DataFrame:
    """Write ``records`` as snapshot ``<prefix>_<stamp>`` with its metadata
    sidecar, or an error log when there are no records; returns that one row."""
    spark = records.sparkSession
    name = snapshot_name(prefix, run_time)
    stamp_text = run_time.strftime("%Y-%m-%d %H:%M:%S")
    if records.isEmpty():
        log = spark.createDataFrame(
            [("failed", f"error_log_{run_time.strftime(STAMP_FORMAT)}", None, None, stamp_text, source,
              "no records to write")],
            METADATA_SCHEMA + ", message string")
        log.coalesce(1).write.mode("errorifexists").json(f"{folder}/error_log_{run_time.strftime(STAMP_FORMAT)}")
        return log.drop("message")
    obs = Observation(f"snapshot-{name}")
    write_csv(records.observe(obs, F.count(F.lit(1)).alias("rows")), f"{folder}/{name}", single_file=True)
    meta = spark.createDataFrame(
        [("success", name, int(obs.get["rows"]), len(records.columns), stamp_text, source)], METADATA_SCHEMA)
    meta.coalesce(1).write.mode("errorifexists").json(f"{folder}/{name}_metadata")
    return meta


def _by_name(rows: DataFrame, column: str) -> DataFrame:
    """All rows of a name in one task, and the names spread over many tasks. Their number is
    given, and a hash is the key so that an earlier shuffle by name does not stand in:
    adaptive execution would leave few tasks of it to write many small files."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64(column))


def write_notes(notes: DataFrame, folder: str) -> None:
    """Write sidecars or error logs as JSON, each in a folder ``name=<filename>``."""
    (_by_name(notes.withColumn("name", F.col("filename")), "name")
     .write.mode("errorifexists").partitionBy("name").json(folder))


def write_snapshots(records: DataFrame, fields: DataFrame, folder: str) -> DataFrame:
    """Write many snapshots at once.

    ``records`` holds ``snapshot`` (the snapshot name), ``requested_at`` and ``pos``
    (the record order) and ``rec`` (variant); ``fields`` holds (snapshot, source,
    timestamp, fields array) per snapshot. Each snapshot has its own fields in its own
    order. Those with the same fields are written together, under ``snapshot=<name>``
    folders (``_snapshot=`` where a field is called that). Every snapshot's sidecar (status, filename, rows, columns, timestamp,
    source, fields) is written beside them; all of them are returned.
    """
    counts = records.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))
    write_notes(fields.join(counts, "snapshot").select(
        F.lit("success").alias("status"), F.col("snapshot").alias("filename"), "rows",
        F.size("fields").alias("columns"), "timestamp", "source", "fields"), f"{folder}/metadata")
    schema = METADATA_SCHEMA + ", fields array<string>"
    meta = records.sparkSession.read.schema(schema).json(f"{folder}/metadata").select(
        "status", "filename", "rows", "columns", "timestamp", "source", "fields")
    for (header,) in fields.select("fields").distinct().collect():
        alike = fields.filter(F.col("fields") == F.array(*map(F.lit, header))).select("snapshot")
        rows = (_by_name(records.join(alike, "snapshot", "left_semi"), "snapshot")
                .sortWithinPartitions("snapshot", "requested_at", "pos")
                .select(F.col("snapshot").alias(free_name("snapshot", header)), *[field(F.col("rec"), name, "string").alias(name) for name in header]))
        write_csv(rows, f"{folder}/snapshots", mode="append", partition_by=free_name("snapshot", header))
    return meta


_NAME = re.compile(r"^(?P<prefix>.+)_(?P<stamp>\d{8}_\d{6})$")


def latest_snapshot_name(spark: SparkSession, folder: str, prefix: str = "api_data") -> str | None:
    """Name of the snapshot with the largest stamp in its name under ``folder``
    (single snapshot folders and ``snapshot=`` partitions); None if there is none.

    Files are listed by Spark (``binaryFile`` without reading contents); only
    the largest name reaches the driver.
    """
    pattern = "(?:^|/)(?:_*snapshot=)?(" + re.escape(prefix) + r"_\d{8}_\d{6})/[^/]+$"
    try:
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .option("pathGlobFilter", "*.csv").load(folder).select("path"))
    except AnalysisException:
        return None
    names = listing.select(F.regexp_extract("path", pattern, 1).alias("name")).filter(F.col("name") != "")
    row = names.agg(F.max("name").alias("name")).first()
    return row["name"] if row and row["name"] else None


def snapshot_path(folder: str, name: str, fields: Sequence[str] | None) -> str:
    """Where a snapshot lies; ``fields`` are those of one written with others."""
    return f"{folder}/{name}" if fields is None else f"{folder}/snapshots/{free_name('snapshot', fields)}={name}"


def read_snapshot(spark: SparkSession, path: str, fields: Sequence[str] | None = None,
                  infer: bool = False) -> DataFrame:
    """A snapshot read back with its header (all text unless ``infer``), or with the names
    ``fields``. The scan itself numbers its columns, as their names may differ only in case."""
    header = read_csv(spark, path, infer=infer).schema.fields
    numbered = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(header)])
    return read_csv(spark, path, schema=numbered).toDF(*(fields or [f.name for f in header]))
