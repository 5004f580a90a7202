"""Tell usable messages from bad ones and keep both, each exactly once.

Every message gets the first fault that applies, or none. One stream writes all of them
to one file sink, parted by whether they are usable. A batch is committed for both parts
at once, so a message is always in exactly one of them, also after a restart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json import field, is_number
from tidewater.streaming.topics import MESSAGE_SCHEMA

#: Faults in the order in which they are looked for.
FAULTS = ("empty", "encoding", "json", "field", "time")

_SECONDS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"


@dataclass(frozen=True)
class Needs:
    """What a topic's messages must hold: text fields, and one of the groups of number
    fields whole; ``time`` is the pattern of the text field ``timestamp``."""

    texts: tuple[str, ...]
    numbers: tuple[tuple[str, ...], ...] = ()
    time: str | None = None


#: Needed fields of the click, listen and sensor topics.
NEEDS = {
    "clickstream_topic": Needs(("user_id", "timestamp", "url", "event_type"), time=_SECONDS),
    "user_events": Needs(("user_id", "track_id", "timestamp"), time=_SECONDS + r"(\.\d+)?Z"),
    "sensor-data": Needs(("sensor_id",), (("value",), ("timestamp", "temperature", "humidity", "pressure"))),
}


def _every(conditions: list[Column]) -> Column:
    found = F.lit(True)
    for condition in conditions:
        found = found & condition
    return found


def message_object(text: Column) -> Column:
    """The one JSON object that ``text`` consists of, as a variant; NULL for any other
    text, also for an object with something after it. The parser stops at the end of a
    value, so the text is read as the first of two list elements."""
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    whole = F.when((F.size(pair) == 2) & text.rlike(r"\}\s*\z"), F.get(pair, F.lit(0)))
    return F.when(F.schema_of_variant(whole).startswith("OBJECT"), whole)


def _fault(need: Needs, found: Column) -> Column:
    """'field', 'time' or NULL for the object of a message."""
    texts = _every([F.schema_of_variant(field(found, name)) == "STRING" for name in need.texts])
    groups = [_every([is_number(field(found, name)) for name in group]) for group in need.numbers]
    numbers = F.lit(True) if not groups else F.coalesce(*[F.when(g, F.lit(True)) for g in groups], F.lit(False))
    fault = F.when(~F.coalesce(texts & numbers, F.lit(False)), "field")
    if need.time:
        time = field(found, "timestamp", "string")
        real = time.rlike(rf"\A{need.time}\z") & F.substring(time, 1, 19).try_cast("timestamp").isNotNull()
        fault = fault.when(~real, "time")
    return fault


def with_faults(messages: DataFrame, needs: Mapping[str, Needs] = NEEDS) -> DataFrame:
    """``messages`` (broker columns) with ``reason``, the first of :data:`FAULTS` that
    applies: 'empty' (NULL or no bytes), 'encoding' (not UTF-8), 'json' (not one JSON
    object), 'field' (a needed field is absent, null or of another type), 'time' (no
    real time in the topic's form). It is NULL for a usable message. Messages of topics
    outside ``needs`` are left out. Where an object repeats a key, the last value counts."""
    text = F.col("value").cast("string")
    by_topic = F.lit(None).cast("string")
    for topic, need in needs.items():
        by_topic = F.when(F.col("topic") == topic, _fault(need, F.col("found"))).otherwise(by_topic)
    reason = (F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty").when(~F.is_valid_utf8(text), "encoding")
              .when(F.col("found").isNull(), "json").otherwise(by_topic))
    return (messages.filter(F.col("topic").isin(*needs)).withColumn("found", F.when(F.is_valid_utf8(text), message_object(text)))
            .withColumn("reason", reason).drop("found"))


def sort_messages(messages: DataFrame, folder: str, needs: Mapping[str, Needs] = NEEDS) -> None:
    """Sort the messages that a stream has now into ``folder``, usable and bad ones apart;
    the next call goes on where this one stopped."""
    query = (with_faults(messages, needs).withColumn("usable", F.col("reason").isNull())
             .writeStream.format("parquet").partitionBy("usable").outputMode("append").option("path", f"{folder}/sorted")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def _sorted(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{MESSAGE_SCHEMA}, reason string, usable boolean").parquet(f"{folder}/sorted")


def usable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The usable messages that :func:`sort_messages` has written, with broker columns."""
    return _sorted(spark, folder).filter("usable").drop("usable", "reason")


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The bad messages, with broker columns and ``reason``. Mended, they can be sent to
    their topic again as new messages."""
    return _sorted(spark, folder).filter("not usable").drop("usable")
