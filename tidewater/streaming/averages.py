"""Running average per sensor after every reading, the same however the readings arrive.

A topic's partitions advance at different speeds, so a reading may arrive after later ones
of another partition. Readings are therefore held until every partition has passed their
time. Those released are averaged in message order, on top of each sensor's sum and count
so far, and published as messages. The sums and counts stay in a table next to the stream,
and a busy sensor's readings are cut into hours over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import keyed_running_totals
from tidewater.streaming.decode import decode_readings
from tidewater.streaming.ledger import Ledger
from tidewater.streaming.topics import MESSAGE_SCHEMA, Broker, TopicLog, publish, read_log, read_topic

AVERAGES_SCHEMA = "sensor_id string, seq bigint, avg double, partition int, offset bigint"
_TOTALS_SCHEMA = "sensor_id string, sum double, count bigint"
_READINGS_SCHEMA = "sensor_id string, value double, timestamp timestamp, partition int, offset bigint"
_ORDER = ["timestamp", "partition", "offset"]


def running_averages(readings: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Each reading's number among its sensor's and the average up to it (``sensor_id,
    seq, avg, partition, offset``), in message order and on top of ``totals``
    (``sensor_id, sum, count``), the readings before."""
    here = keyed_running_totals(readings, "sensor_id", _ORDER, "value")
    if totals is None:
        total, count = F.col("run_sum"), F.col("run_count")
    else:
        here = here.join(totals.filter("sensor_id is not null"), "sensor_id", "left")
        total = F.col("run_sum") + F.coalesce("sum", F.lit(0.0))
        count = F.col("run_count") + F.coalesce("count", F.lit(0))
    return here.select("sensor_id", count.alias("seq"), F.try_divide(total, count).alias("avg"), "partition", "offset")


def first_offsets(spark: SparkSession, source: TopicLog, topic: str) -> dict[int, int]:
    """The partitions of a stored topic, each with its first offset."""
    log = read_log(spark, source, topic)
    return {r.partition: r.first for r in log.groupBy("partition").agg(F.min("offset").alias("first")).collect()}


def _advance(progress: dict[str, dict], messages: DataFrame, firsts: Mapping[int, int | None]) -> dict[str, dict]:
    """How far each partition has come. A stored log may deliver its files in any order, so
    a partition has passed a time only once no offset before it is missing."""
    new = {k: dict(v) for k, v in progress.items()}
    for r in messages.groupBy("partition").agg(F.max("offset").alias("last"), F.count("*").alias("n"),
                                               F.unix_micros(F.max("timestamp")).alias("time")).collect():
        seen = new.setdefault(str(r.partition), {"last": r.last, "n": 0, "time": r.time, "passed": None})
        seen |= {"last": max(seen["last"], r.last), "n": seen["n"] + r.n, "time": max(seen["time"], r.time)}
        first = firsts.get(r.partition)
        if first is None or seen["n"] == seen["last"] - first + 1:
            seen["passed"] = seen["time"]
    return new


def _horizon(progress: dict[str, dict], firsts: Mapping[int, int | None]) -> int | None:
    passed = [progress.get(str(p), {}).get("passed") for p in firsts]
    return None if None in passed or not passed else min(passed)


class AverageStream:
    """The stream's state below ``folder``. ``firsts`` names the topic's partitions, each
    with its first offset, or None where the source delivers a partition in order."""

    def __init__(self, spark: SparkSession, folder: str, topic: str, firsts: Mapping[int, int | None], sink: Broker | None = None):
        self.spark, self.topic, self.firsts, self.sink = spark, topic, firsts, sink
        self.ledger = Ledger(spark, folder)

    def _table(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _held(self, entry: dict) -> DataFrame:
        readings = self._table([path for path, _ in entry.get("open", [])], _READINGS_SCHEMA)
        return readings if entry.get("horizon") is None else readings.filter(F.unix_micros("timestamp") >= entry["horizon"])

    def _totals(self, entry: dict) -> DataFrame:
        return self._table([entry["totals"]] if entry.get("totals") else [], _TOTALS_SCHEMA)

    def _release(self, last: dict, readings: DataFrame) -> dict[str, str]:
        """Average and publish readings, and add them to the totals."""
        averages, messages, totals = map(self.ledger.new_path, ("averages", "messages", "totals"))
        running_averages(readings, self._totals(last)).write.parquet(averages)
        rows = self._table([averages], AVERAGES_SCHEMA)
        publish(rows.drop("seq"), self.sink or messages, self.topic, "partition", "offset")
        sums = readings.groupBy("sensor_id").agg(F.sum("value").alias("sum"), F.count("*").alias("count"))
        (self._totals(last).union(sums).groupBy("sensor_id").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
         .write.parquet(totals))
        return {"averages": averages, "messages": messages, "totals": totals}

    def fold(self, messages: DataFrame, batch: int) -> None:
        """Take in one batch of the topic's messages and release what is due."""
        entries = self.ledger.entries()
        if any(e["batch"] == batch for e in entries):
            return
        last = entries[-1] if entries else {}
        progress = _advance(last.get("progress", {}), messages, self.firsts)
        path = self.ledger.new_path("readings")
        decode_readings(messages).write.parquet(path)
        horizon = _horizon(progress, self.firsts)
        horizon = last.get("horizon") if horizon is None else max(horizon, last.get("horizon") or horizon)
        opened, facts = [*last.get("open", []), [path, max((p["time"] for p in progress.values()), default=0)]], {"totals": last.get("totals")}
        if horizon is not None:
            late_too = self._table([path], _READINGS_SCHEMA)
            facts = self._release(last, self._held(last).union(late_too).filter(F.unix_micros("timestamp") < horizon))
            opened = [[p, until] for p, until in opened if until >= horizon]
        self.ledger.add(len(entries), batch, open=opened, horizon=horizon, progress=progress, **facts)

    def close(self) -> None:
        """Release all that is held, as no earlier message can follow."""
        entries = self.ledger.entries()
        if entries and entries[-1]["open"]:
            last = entries[-1]
            facts = self._release(last, self._held(last))
            after = 1 + max((p["time"] for p in last["progress"].values()), default=0)
            self.ledger.add(len(entries), last["batch"], open=[], horizon=after, progress=last["progress"], **facts)

    def averages(self) -> DataFrame:
        """All averages: those released, and what the readings still held come to so far."""
        entries = self.ledger.entries()
        released = self._table([e["averages"] for e in entries if e.get("averages")], AVERAGES_SCHEMA)
        last = entries[-1] if entries else {}
        return released.union(running_averages(self._held(last), self._totals(last))) if last.get("open") else released

    def messages(self) -> DataFrame:
        """The messages published so far, with broker columns."""
        return self._table([e["messages"] for e in self.ledger.entries() if e.get("messages")], MESSAGE_SCHEMA)


def average_readings(spark: SparkSession, source: TopicLog | Broker, topic: str, target: str, folder: str, complete: bool,
                     firsts: Mapping[int, int | None] | None = None, sink: Broker | None = None) -> AverageStream:
    """Average the readings of ``topic`` that are there now and publish them to topic
    ``target``. The next call with the same ``folder`` goes on where this one stopped.

    With ``complete``, no message of the time so far will follow, and the last readings
    are released as well. ``firsts`` must name a broker's partitions (with None); those
    of a stored log are looked up. A reading that still arrives after its time has been
    released comes after the readings released before it.
    """
    if firsts is None:
        if isinstance(source, Broker):
            raise ValueError("name the partitions of a broker's topic")
        firsts = first_offsets(spark, source, topic)
    stream = AverageStream(spark, folder, target, firsts, sink)
    query = (read_topic(spark, source, topic).writeStream.foreachBatch(stream.fold)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if complete:
        stream.close()
    return stream
