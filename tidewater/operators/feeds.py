"""JSON feed ingestion: fetch rounds, token normalisation, upsert, posts records.

The feed log (one row per HTTP attempt) is replayed as the transport: rows are
grouped into fetch rounds, the retry policy decides how many attempts a round
makes, and the final response's body is unwrapped into records with column
expressions. Token records are merged into the keyed ``tokens`` table by one
aggregation and one join, not one statement per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.ids import assign_ids, max_id
from tidewater.operators.scan import keyed_fill_forward, keyed_running_totals
from tidewater.session import run_dir

# --------------------------------------------------------------------------
# Fetch rounds and the retry policy
# --------------------------------------------------------------------------

#: Most attempts a fetch round makes.
MAX_ATTEMPTS = 3
#: Seconds before the second attempt; each later wait doubles (5 s, then 10 s).
RETRY_DELAY_S = 5
#: Seconds a request may take before it counts as a timeout.
TIMEOUT_S = 30


def retry_wait_seconds(attempt: int, delay: float = RETRY_DELAY_S) -> float:
    """Wait before attempt ``attempt + 1``: ``delay * 2 ** (attempt - 1)``."""
    return delay * 2 ** (attempt - 1)


def is_retryable(status: Column) -> Column:
    """A response worth retrying: no response at all (timeout, reset), 429 or 5xx."""
    return status.isNull() | (status == 429) | (status >= 500)


def fetch_rounds(log: DataFrame) -> DataFrame:
    """Group attempt rows into rounds: (url, round, tries array sorted by time).

    A round starts at each attempt-1 row; a later attempt belongs to the latest
    earlier attempt-1 row of the same url. Rows before any attempt-1 row of
    their url belong to no round. The assignment is a keyed forward fill that
    splits a url holding most of the log over many tasks.
    """
    marked = log.withColumn("__start", F.col("attempt") == 1)
    filled = keyed_fill_forward(marked, "url", ("requested_at", "response_id"),
                                ("requested_at", "response_id"), "__start")
    tagged = filled.filter(F.col("fill_response_id").isNotNull()).withColumn(
        "__round", F.struct(F.col("fill_requested_at").alias("requested_at"),
                            F.col("fill_response_id").alias("response_id")))
    return tagged.groupBy("url", F.col("__round").alias("round")).agg(
        F.array_sort(F.collect_list(F.struct(
            "requested_at", "response_id", "attempt",
            F.col("http_status").alias("status"), "error", "body"))).alias("tries"))


def replay_rounds(log: DataFrame, max_attempts: int = MAX_ATTEMPTS, retry_all: bool = False) -> DataFrame:
    """Replay each round's rows as a scripted transport under the retry policy.

    Request n returns row n's status and body, or its error. The round stops
    after a 200 or a non-retryable status (with ``retry_all``, only after a
    200), or after ``max_attempts``. One row
    per round: url, requested_at (of attempt 1), status and body of the last
    attempt, attempts made, and one (attempt, error) entry per failed attempt
    ('HTTP <status>' when a status came back).
    """
    rounds = fetch_rounds(log)
    tries = F.slice(F.col("tries"), 1, max_attempts)
    if retry_all:
        stops = F.transform(tries, lambda x: F.coalesce(x["status"] == 200, F.lit(False)))
    else:
        stops = F.transform(tries, lambda x: ~is_retryable(x["status"]) | (x["status"] == 200))
    stop_at = F.array_position(stops, True)
    attempts = F.when(stop_at > 0, stop_at).otherwise(F.size(tries)).cast("int")
    made = F.slice(tries, 1, attempts)
    failed = F.filter(
        F.transform(made, lambda x, i: F.struct(
            (i + 1).cast("int").alias("attempt"),
            F.coalesce(x["error"], F.concat(F.lit("HTTP "), x["status"].cast("string")),
                       F.lit("no response")).alias("error"),
            x["status"].alias("status"))),
        lambda e: e["status"].isNull() | (e["status"] != 200))
    errors = F.transform(failed, lambda e: F.struct(e["attempt"].alias("attempt"), e["error"].alias("error")))
    last = F.element_at(made, attempts)
    return rounds.select(
        "url",
        F.col("round.requested_at").alias("requested_at"),
        last["status"].cast("int").alias("status"),
        last["body"].alias("body"),
        attempts.alias("attempts"),
        errors.cast("array<struct<attempt:int,error:string>>").alias("errors"),
    )


# --------------------------------------------------------------------------
# Token records
# --------------------------------------------------------------------------

#: Token feed field, table column and column type, in table order. The feed
#: names its fields in camel case; the table uses snake case.
TOKEN_FIELDS = (
    ("name", "name", "string"),
    ("ticker", "symbol", "string"),
    ("address", "address", "string"),
    ("chain", "chain", "string"),
    ("description", "description", "string"),
    ("imageUrl", "image_url", "string"),
    ("initPrice", "price", "double"),
    ("lastMcap", "market_cap", "double"),
    ("totalVolume", "volume_24h", "double"),
    ("totalHolders", "holders_count", "int"),
    ("top10HoldPercent", "top10_hold_percent", "double"),
    ("createdAt", "created_at", "timestamp"),
    ("lastBuy", "last_buy", "timestamp"),
    ("isMigratedToDex", "is_migrated_to_dex", "boolean"),
)

#: Columns of the normalised records, in output order.
NORMALIZED_COLUMNS = (
    "name", "symbol", "address", "chain", "description", "image_url", "price", "market_cap",
    "volume_24h", "holders_count", "top10_hold_percent", "created_at", "last_buy", "fetch_time",
    "is_migrated_to_dex",
)

#: Columns of the tokens table.
TOKEN_COLUMNS = ("id",) + NORMALIZED_COLUMNS

#: Columns a later record of a known address overwrites (NULLs included).
UPDATED_COLUMNS = (
    "name", "symbol", "description", "image_url", "price", "market_cap", "volume_24h",
    "holders_count", "top10_hold_percent", "last_buy", "fetch_time", "is_migrated_to_dex",
)

#: Columns the first record of an address supplies and later records keep.
KEPT_COLUMNS = ("chain", "created_at")

TOKENS_SCHEMA = (
    "id bigint, name string, symbol string, address string, chain string, description string, "
    "image_url string, price double, market_cap double, volume_24h double, holders_count int, "
    "top10_hold_percent double, created_at timestamp, last_buy timestamp, fetch_time timestamp, "
    "is_migrated_to_dex boolean"
)

#: Timestamp fields of token records given in epoch milliseconds.
EPOCH_FIELDS = ("createdAt", "lastBuy")


def normalize_tokens(records: DataFrame, rec_col: str = "rec", fetch_time: Column | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Rename token fields through :data:`TOKEN_FIELDS`, type them and stamp
    ``fetch_time``. Absent fields and text that is not a number give NULL;
    fields outside the map are dropped."""
    rec = F.col(rec_col)
    by_column = {}
    for feed_name, column, type_name in TOKEN_FIELDS:
        if type_name == "timestamp":
            by_column[column] = J.epoch_field(rec, feed_name)
        else:
            by_column[column] = J.field(rec, feed_name, type_name)
    by_column["fetch_time"] = (fetch_time if fetch_time is not None else F.lit(None)).cast("timestamp")
    return records.select(*keep, *[by_column[c].alias(c) for c in NORMALIZED_COLUMNS])


def token_responses(log: DataFrame, feed: str = "tokens") -> DataFrame:
    """The 200 responses of one feed in the log."""
    return log.filter((F.col("feed") == feed) & (F.col("http_status") == 200))


def token_records(log: DataFrame, feed: str = "tokens") -> DataFrame:
    """Normalised token records of every 200 response, with their order columns
    (requested_at, response_id, pos); fetch_time is the response's requested_at."""
    unwrapped = J.unwrap(token_responses(log, feed), keep=("response_id", "requested_at"))
    ok = unwrapped.filter(F.col("status") == "ok")
    return normalize_tokens(ok, fetch_time=F.col("requested_at"),
                            keep=("requested_at", "response_id", "pos"))


def epoch_fields(log: DataFrame, feed: str = "tokens") -> DataFrame:
    """One row per record and epoch field: (response_id, pos, field, raw, ts)."""
    ok = J.unwrap(token_responses(log, feed)).filter(F.col("status") == "ok")
    per_field = F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), J.raw_field(F.col("rec"), name).alias("raw"),
                 J.epoch_field(F.col("rec"), name).alias("ts"))
        for name in EPOCH_FIELDS]))
    return ok.select("response_id", "pos", per_field.alias("f")).select(
        "response_id", "pos", "f.field", "f.raw", "f.ts")


def empty_tokens(spark) -> DataFrame:
    return spark.createDataFrame([], TOKENS_SCHEMA)


def upsert(table: DataFrame, records: DataFrame, order_cols: Sequence[str],
           keep_order: bool = False) -> DataFrame:
    """Merge ordered token records into the tokens table, keyed by address.

    Equivalent to applying the records one by one in ``order_cols`` order: a new
    address inserts a row with a fresh id; a known address keeps its id, chain
    and created_at and takes the other twelve columns from its last record,
    NULLs included. Within the batch the first record of a new address supplies
    chain and created_at. A NULL address never matches, so each such record
    inserts a row.

    The batch is reduced to one row per address with ``max_by``/``min_by`` on
    the order (a partial aggregate, so a popular address never gathers in one
    task) and written to the shared folder, so the records are read once and Spark
    knows the batch's size: it goes to every task if it is small, and then the table is
    not shuffled. The table is left-joined with it once, and new addresses come from a
    semi join on the table's address column. New ids follow the table's largest. Records
    may bring an ``id`` each, and then a new address takes the smallest of its records.

    With ``keep_order`` the result also carries ``__last_order`` and
    ``__first_order`` (the order of the records that supplied each address's
    columns), and a table carrying them merges by order rather than by arrival:
    a batch holding earlier records than the table's still gives the result of
    one in-order upsert. Rows without these columns count as older than any
    record.
    """
    order = F.struct(*order_cols)
    keyed = records.filter(F.col("address").isNotNull())
    own_ids = [F.min("id").alias("id")] if "id" in records.columns else []
    batch = keyed.groupBy("address").agg(
        F.max_by(F.struct(*UPDATED_COLUMNS, order.alias("__o")), order).alias("last"),
        F.min_by(F.struct(*KEPT_COLUMNS, order.alias("__o")), order).alias("first"),
        *own_ids,
    )
    folder = run_dir(records.sparkSession, "upsert")
    batch.write.parquet(folder)
    batch = records.sparkSession.read.parquet(folder)
    order_type = batch.schema["last"].dataType["__o"].dataType
    current = table.filter(F.col("address").isNotNull())
    for c in ("__last_order", "__first_order"):
        if c not in current.columns:
            current = current.withColumn(c, F.lit(None).cast(order_type))
    t = current.select(*[F.col(c).alias(f"t_{c}") for c in (*TOKEN_COLUMNS, "__last_order", "__first_order")])
    b = batch.select(F.col("address").alias("b_address"), F.col("last").alias("b_last"),
                     F.col("first").alias("b_first"), (F.col("id") if own_ids else F.lit(None).cast("bigint")).alias("b_id"))
    on = F.col("t_address") == F.col("b_address")
    table_side = t.join(b, on, "left")
    new_side = b.join(t.select("t_address").join(b.select("b_address"), on, "left_semi"), on, "left_anti")
    in_batch = F.col("b_address").isNotNull()
    in_table = F.col("t_address").isNotNull()
    newer = in_batch & (~in_table | F.col("t___last_order").isNull()
                        | (F.col("b_last.__o") > F.col("t___last_order")))
    earlier = in_batch & (~in_table | (F.col("t___first_order").isNotNull()
                                       & (F.col("b_first.__o") < F.col("t___first_order"))))
    merged_cols = []
    for c in TOKEN_COLUMNS:
        if c == "address":
            merged_cols.append(F.coalesce(F.col("t_address"), F.col("b_address")).alias(c))
        elif c == "id":
            merged_cols.append(F.coalesce("t_id", "b_id").alias(c))
        elif c in UPDATED_COLUMNS:
            merged_cols.append(F.when(newer, F.col(f"b_last.{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            merged_cols.append(F.when(earlier, F.col(f"b_first.{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    merged_cols += [
        F.when(newer, F.col("b_last.__o")).otherwise(F.col("t___last_order")).alias("__last_order"),
        F.when(earlier, F.col("b_first.__o")).otherwise(F.col("t___first_order")).alias("__first_order"),
    ]
    kept = table_side.select(*merged_cols)
    null_rows = records.filter(F.col("address").isNull()).select(
        *(["id"] if own_ids else []), *NORMALIZED_COLUMNS, order.alias("__last_order"), order.alias("__first_order"))
    no_table_row = [F.lit(None).cast(f.dataType).alias(f.name) for f in t.schema.fields]
    new_rows = new_side.select("*", *no_table_row).select(*merged_cols)
    if own_ids:
        numbered = new_rows.unionByName(null_rows)
    else:
        numbered = assign_ids(new_rows.drop("id").unionByName(null_rows), max_id(table) + 1)
    old_null = table.filter(F.col("address").isNull())
    for c in ("__last_order", "__first_order"):
        if c not in old_null.columns:
            old_null = old_null.withColumn(c, F.lit(None).cast(order_type))
    out = (kept.unionByName(numbered.select(*TOKEN_COLUMNS, "__last_order", "__first_order"))
           .unionByName(old_null.select(*TOKEN_COLUMNS, "__last_order", "__first_order")))
    return out if keep_order else out.select(*TOKEN_COLUMNS)


def token_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """The version of its token that each record of :func:`token_records` writes: address,
    version and the columns that an upsert overwrites.

    Versions count on from those in ``history`` (``address, version``). A popular token's
    records are cut into hours over many tasks. A record without an address is a token of
    its own, at version 1.
    """
    heads = (history.filter("address is not null").groupBy("address").agg(F.max("version").alias("earlier")))
    order = ("requested_at", "response_id", "pos")
    numbered = keyed_running_totals(records.withColumn("one", F.lit(1)), "address", order, "one").join(heads, "address", "left")
    version = F.when(F.col("address").isNull(), 1).otherwise(F.col("run_count") + F.coalesce("earlier", F.lit(0)))
    return numbered.select("address", version.cast("bigint").alias("version"), *UPDATED_COLUMNS)


# --------------------------------------------------------------------------
# Posts records
# --------------------------------------------------------------------------

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def records_table(records: DataFrame, rec_col: str = "rec", raw_col: str = "raw",
                  order_cols: Sequence[str] = ("response_id", "pos")) -> DataFrame:
    """A table with one column per field seen in any record, in first-seen order.

    A field whose non-NULL values are all integers becomes bigint; any other
    field is text. Absent fields are NULL. Discovering the fields is schema
    inference: one aggregate returns the field names and types (a row per
    field, not per record) to the driver, as ``spark.read.json`` does.
    """
    keys = records.select(*order_cols, F.posexplode(F.json_object_keys(F.col(raw_col))).alias("k", "key"))
    first_seen = keys.groupBy("key").agg(F.min(F.struct(*order_cols, "k")).alias("first"))
    rec = F.col(rec_col)
    fields = [r["key"] for r in first_seen.orderBy("first").select("key").collect()]
    if not fields:
        return records.select(F.lit(None).alias("__empty")).limit(0).drop("__empty")
    typing = records.agg(*[
        F.count_if(J.field(rec, f).isNotNull()
                   & ~F.schema_of_variant(J.field(rec, f)).isin(*_INTEGER_TYPES, "VOID")).alias(f"t{i}")
        for i, f in enumerate(fields)]).first()
    cols = []
    for i, f in enumerate(fields):
        type_name = "string" if typing[f"t{i}"] else "bigint"
        cols.append(J.field(rec, f, type_name).alias(f))
    return records.select(*cols)
