"""End-to-end jobs: report exports, feed ingestion, warehouse and lead loads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions.time import collected_utc
from tidewater.operators import feeds, hr, quality, sales
from tidewater.session import exact_names, free_name, job, run_dir, table_location
from tidewater.sources import csv, jdbc, snapshots
from tidewater.sources.tables import latest_version, read_table, write_version

# --------------------------------------------------------------------------
# HR exports
# --------------------------------------------------------------------------

#: Folder prefix of each HR report.
HR_REPORTS = ("employees", "departments", "employees-departments", "department-summaries")


@job
def job_hr_exports(spark: SparkSession, root: str, out_folder: str | None = None,
                   as_of: dt.datetime = hr.DEFAULT_AS_OF) -> DataFrame:
    """Write the four HR reports as headed CSV folders ``<report>_<stamp>``.

    A report with no rows writes nothing; a failing report does not stop the
    others. Returns (report, rows, written) per report.
    """
    out_folder = out_folder or run_dir(spark, "hr-exports")
    employees, departments = read_table(spark, root, "employees"), read_table(spark, root, "departments")
    stamp = as_of.strftime("%Y%m%d_%H%M%S")
    builders = {
        "employees": lambda: hr.employee_directory(employees, departments),
        "departments": lambda: hr.department_profile(employees, departments),
        "employees-departments": lambda: hr.employee_department_window(employees, departments),
        "department-summaries": lambda: hr.department_recent_hires(employees, departments, as_of),
    }
    results = []
    for report in HR_REPORTS:
        try:
            df = builders[report]()
            written = _export_ordered(df, f"{out_folder}/{report}_{stamp}")
            results.append((report, written.rows, written.written))
        except Exception:
            results.append((report, 0, False))
    return spark.createDataFrame(results, "report string, rows bigint, written boolean")


def _export_ordered(df: DataFrame, path: str) -> csv.Exported:
    """Export a report that carries its own order as a headed CSV folder.

    The report's sort is a range-partitioned sort, so its part files are
    written in parallel and, taken in name order, hold the rows in report
    order. The row count is observed above the sort while writing.
    """
    if df.isEmpty():
        return csv.Exported(False, 0)
    obs = Observation("report")
    csv.write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), path)
    return csv.Exported(True, int(obs.get["rows"]))


@job
def csv_export_table(spark: SparkSession, root: str, table: str = "employees",
                     path: str | None = None) -> DataFrame:
    """Export a table as one headed CSV in id order: (written, rows)."""
    done = csv.export_table(read_table(spark, root, table), path or run_dir(spark, f"{table}-csv"))
    return spark.createDataFrame([(done.written, done.rows)], "written boolean, rows bigint")


# --------------------------------------------------------------------------
# Posts feed to CSV snapshots
# --------------------------------------------------------------------------


def _posts_records(log: DataFrame, prefix: str = "api_data") -> DataFrame:
    """Records of each posts fetch round with the round's snapshot name
    ``<prefix>_<stamp>``. A round without a 200, or whose body holds no record, has
    one row of status 'error' and the reason in ``message``."""
    rounds = feeds.replay_rounds(log.filter(F.col("feed") == "posts"))
    good = F.coalesce(F.col("status") == 200, F.lit(False))
    named = rounds.select(
        "url", "requested_at", F.when(good, F.col("body")).alias("body"),
        F.concat(F.lit(f"{prefix}_"), F.date_format("requested_at", snapshots.STAMP_PATTERN)).alias("snapshot"),
        F.when(good, "no records in the response")
        .otherwise(F.element_at("errors", -1)["error"]).alias("message"))
    return J.unwrap(named, keep=("snapshot", "url", "requested_at", "message"), with_raw=True)


@job
@exact_names
def csv_snapshot(spark: SparkSession, root: str, response_id: int | None = None,
                 prefix: str = "api_data", folder: str | None = None) -> DataFrame:
    """Snapshot the records of one posts response (default: the earliest 200
    response) and return its metadata sidecar or error log row."""
    log = read_table(spark, root, "feed_responses")
    posts = feeds.token_responses(log, "posts")
    if response_id is None:
        first = posts.orderBy("requested_at", "response_id").select("response_id", "url", "requested_at").first()
    else:
        first = posts.filter(F.col("response_id") == response_id).select(
            "response_id", "url", "requested_at").first()
    if first is None:
        return spark.createDataFrame([], snapshots.METADATA_SCHEMA)
    one = posts.filter(F.col("response_id") == first["response_id"])
    recs = J.unwrap(one, keep=("response_id",), with_raw=True).filter(F.col("status") == "ok")
    table = feeds.records_table(recs)
    run_time = collected_utc(first["requested_at"])
    return snapshots.write_snapshot(table, folder or run_dir(spark, "snapshots"), prefix, first["url"], run_time)


def _write_posts_snapshots(spark: SparkSession, log: DataFrame, folder: str,
                           prefix: str = "api_data") -> DataFrame:
    """Write every good round's snapshot and sidecar, and an error log for each other round.

    The unwrapped records feed several jobs (field discovery, the snapshot and
    metadata writes), so they are persisted once for the run.
    """
    recs = _posts_records(log, prefix).persist(StorageLevel.MEMORY_AND_DISK)
    ok = recs.filter(F.col("status") == "ok")
    keys = ok.select("snapshot", "requested_at", "pos",
                     F.posexplode(F.json_object_keys("raw")).alias("k", "key"))
    fields = (keys.groupBy("snapshot", "key").agg(F.min(F.struct("pos", "k")).alias("first"))
              .groupBy("snapshot").agg(F.array_sort(F.collect_list(F.struct("first", "key"))).alias("f"))
              .select("snapshot", F.transform("f", lambda x: x["key"]).alias("fields")))
    info = ok.groupBy("snapshot").agg(F.first("url").alias("source"), F.min("requested_at").alias("ts"))
    fields = fields.join(info, "snapshot").select(
        "snapshot", "source", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("timestamp"), "fields")
    failed = recs.filter(F.col("status") == "error").select(
        F.lit("failed").alias("status"),
        F.concat(F.lit("error_log_"), F.date_format("requested_at", snapshots.STAMP_PATTERN)).alias("filename"),
        F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("int").alias("columns"),
        F.date_format("requested_at", "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        F.col("url").alias("source"), "message")
    snapshots.write_notes(failed, f"{folder}/error_logs")
    meta = snapshots.write_snapshots(ok.select("snapshot", "requested_at", "pos", "rec"), fields, folder)
    recs.unpersist()
    return meta


@job
@exact_names
def latest_snapshot_scan(spark: SparkSession, root: str, folder: str | None = None,
                         prefix: str = "api_data") -> DataFrame:
    """Snapshot every good posts round, then read the newest snapshot back as
    text (empty result and status 'skipped' when there is none)."""
    folder = folder or run_dir(spark, "posts-snapshots")
    _write_posts_snapshots(spark, read_table(spark, root, "feed_responses"), folder, prefix)
    found = scan_latest(spark, folder, prefix)
    return found[1]


def scan_latest(spark: SparkSession, folder: str, prefix: str = "api_data",
                infer: bool = False) -> tuple[str, DataFrame, str | None]:
    """(status, rows, name) of the newest snapshot under ``folder``."""
    name = snapshots.latest_snapshot_name(spark, folder, prefix)
    if name is None:
        return "skipped", spark.createDataFrame([], "id string, userId string, title string, body string"), None
    partitioned = True
    meta = None
    try:
        meta = spark.read.schema("fields array<string>").json(f"{folder}/metadata/name={name}").first()
    except AnalysisException:
        partitioned = False
    fields = list(meta["fields"]) if meta is not None else None
    path = snapshots.snapshot_path(folder, name, fields if partitioned else None)
    return "found", snapshots.read_snapshot(spark, path, fields, infer=infer), name


@job
@exact_names
def job_api_to_csv(spark: SparkSession, root: str, folder: str | None = None,
                   required: Sequence[str] = ("id", "title", "body"),
                   fail_on_invalid: bool = False) -> DataFrame:
    """Replay the posts feed with retries, snapshot each good round, then
    validate the newest snapshot; returns its report with the filename."""
    folder = folder or run_dir(spark, "api-to-csv")
    _write_posts_snapshots(spark, read_table(spark, root, "feed_responses"), folder)
    status, rows, name = scan_latest(spark, folder, infer=True)
    if name is None:
        return spark.createDataFrame([], "filename string, row_count bigint, column_count int, "
                                         "has_required_columns boolean, no_empty_required boolean, "
                                         "unique_ids boolean, no_duplicates boolean, valid_types boolean, "
                                         "status string")
    report = quality.validation_report(rows, required).select(F.lit(name).alias("filename"), "*")
    report = report.cache()
    report.write.mode("errorifexists").json(f"{folder}/{name}_validation")
    if fail_on_invalid and report.filter(F.col("status") != "valid").count():
        raise quality.ChecksFailed(f"snapshot {name} is invalid")
    return report


# --------------------------------------------------------------------------
# Token feed to table
# --------------------------------------------------------------------------


def round_status(status, body):
    """'success', 'warning' or 'failed' for a round's final response (items-only
    unwrapping): failed without a 200, for a body that is not JSON, [] or {};
    warning for an object whose items list is empty."""
    v = F.try_parse_json(body)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    items = F.try_variant_get(v, "$.items", "array<variant>")
    return (F.when(status != 200, "failed")
            .when(v.isNull(), "failed")
            .when(as_list.isNotNull(), F.when(F.size(as_list) > 0, "success").otherwise("failed"))
            .when(as_object.isNull(), "failed")
            .when(F.size(as_object) == 0, "failed")
            .when(items.isNotNull() & (F.size(items) == 0), "warning")
            .otherwise("success"))


@job
@exact_names
def job_feed_to_table(spark: SparkSession, root: str, folder: str | None = None,
                      tokens_path: str | None = None) -> DataFrame:
    """Ingest the token feed: replay rounds with retries, back up each good
    round's raw records as CSV, normalise and upsert them into the tokens
    table in request order. Writes a per-round status report; returns the
    final tokens table."""
    folder = folder or run_dir(spark, "feed-to-table")
    log = read_table(spark, root, "feed_responses")
    rounds = feeds.replay_rounds(log.filter(F.col("feed") == "tokens"))
    rounds = rounds.withColumn("round_status", round_status(F.col("status"), F.col("body")))
    good = rounds.filter(F.col("round_status") == "success").withColumn(
        "backup", F.concat(F.lit("token_data_"), F.date_format("requested_at", snapshots.STAMP_PATTERN)))
    recs = J.unwrap(good, keep=("backup", "url", "requested_at"), keys=("items",), with_raw=True)
    recs = recs.filter(F.col("status") == "ok").persist(StorageLevel.MEMORY_AND_DISK)
    raw_fields = feeds.records_table(recs, order_cols=("requested_at", "pos")).columns
    if raw_fields:
        name = free_name("backup", raw_fields)
        backup = recs.repartition("backup").select(F.col("backup").alias(name), *[J.field(F.col("rec"), c, "string").alias(c) for c in raw_fields])
        csv.write_csv(backup, f"{folder}/backups", partition_by=name)
    tokens_path = tokens_path or f"{folder}/tokens"
    version, current = ensure_tokens_table(spark, tokens_path)
    records = feeds.normalize_tokens(recs, fetch_time=F.col("requested_at"),
                                     keep=("requested_at", "url", "pos"))
    try:
        final = write_version(feeds.upsert(current, records, ("requested_at", "url", "pos")),
                              tokens_path, version + 1)
        table_ok = True
    except Exception:
        final, table_ok = current, False
    report = rounds.select("url", "requested_at", "attempts",
                           F.when((F.col("round_status") == "success") & F.lit(not table_ok), "warning")
                           .otherwise(F.col("round_status")).alias("status"))
    report.write.mode("errorifexists").json(f"{folder}/rounds")
    recs.unpersist()
    return final


def ensure_tokens_table(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    """The latest version of the tokens table at ``path``; an absent table is
    created as an empty version 0 with the tokens schema."""
    version, current = latest_version(spark, path)
    if version is None:
        return 0, write_version(feeds.empty_tokens(spark), path, 0)
    return version, current


# --------------------------------------------------------------------------
# Sales CSV jobs
# --------------------------------------------------------------------------


def sales_leads(spark: SparkSession, csv_path: str, out_folder: str, jdbc_url: str, jdbc_table: str,
                properties: Mapping[str, str] | None = None, stage: str = "Lead") -> tuple[DataFrame, dict]:
    """Read the sales CSV once (inferred types), keep ``stage`` rows, replace a
    one-file CSV folder with them and append them to a relational table.

    The kept rows are persisted so both sinks read them once. Each sink's
    outcome is reported separately; one failing does not stop the other.
    """
    leads = csv.read_csv(spark, csv_path).filter(F.col("opportunity_stage") == F.lit(stage)).persist()
    outcome = {}
    try:
        csv.write_csv(leads, out_folder, mode="overwrite", single_file=True)
        outcome["csv"] = "ok"
    except Exception as exc:
        outcome["csv"] = f"failed: {str(exc).splitlines()[0]}"
    try:
        jdbc.append(leads, jdbc_url, jdbc_table, properties)
        outcome["table"] = "ok"
    except Exception as exc:
        outcome["table"] = f"failed: {str(exc).splitlines()[0]}"
    return leads, outcome


def sales_warehouse(spark: SparkSession, csv_path: str, database: str, table: str,
                    database_location: str | None = None,
                    close_range: tuple[dt.date, dt.date] = sales.DEFAULT_CLOSE_RANGE) -> DataFrame:
    """Append the sales CSV to ``database.table``, rebuild the partitioned copy
    from the loaded table, write the two report tables, and return revenue per
    region for the close-date range (reading only partitions in range)."""
    csv.append_to_table(csv.read_csv(spark, csv_path), database, table, database_location)
    opps = spark.table(f"`{database}`.`{table}`")
    part_name = f"`{database}`.`{table}_by_close_date`"
    copy = sales.write_partitioned(sales.partitioned_copy(opps), table=part_name,
                                   path=table_location(spark, f"{database}/{table}_by_close_date"))
    csv.replace_table(sales.revenue_by_region_segment(opps), f"`{database}`.`revenue_by_region_segment`",
                      table_location(spark, f"{database}/revenue_by_region_segment"))
    csv.replace_table(sales.conversion_by_salesperson(opps), f"`{database}`.`conversion_by_salesperson`",
                      table_location(spark, f"{database}/conversion_by_salesperson"))
    return sales.revenue_in_close_range(copy, *close_range)


def extract_load(spark: SparkSession, locations: Sequence[str], database: str, table: str,
                 database_location: str | None = None) -> DataFrame:
    """Load the first readable CSV location (with fallbacks) into
    ``database.table``; returns (source, rows_loaded, table_rows). Raises when
    no location can be read or the load fails."""
    source, df = csv.first_readable(spark, locations)
    loaded = csv.append_to_table(df, database, table, database_location)
    return spark.createDataFrame([(source, loaded.rows_added, loaded.table_rows)],
                                 "source string, rows_loaded bigint, table_rows bigint")
