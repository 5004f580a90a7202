"""Click sessions and the message quarantine, against plain Python over any split of the log."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from tidewater.operators.sessions import click_sessions
from tidewater.streaming import quarantine

T0 = dt.datetime(2024, 12, 1)
HALF_HOUR = dt.timedelta(minutes=30)


def expected_sessions(clicks):
    found = []
    for user in {c[0] for c in clicks if c[0] is not None}:
        last = None
        for _, at, url in sorted((c for c in clicks if c[0] == user and c[1] is not None), key=lambda c: c[1]):
            if last is None or at - last > HALF_HOUR:
                found.append([user, at, at, 0, set()])
            found[-1][2] = last = at
            found[-1][3] += 1
            found[-1][4] |= {url} - {None}
    return sorted((*f[:4], len(f[4])) for f in found)


def as_rows(df):
    return sorted(map(tuple, df.collect()))


def test_sessions_equal_brute_force(spark):
    # Clicks made up for the test: one busy user, pauses of exactly half an hour and just over.
    rng = random.Random(1)
    clicks = [("busy", T0 + dt.timedelta(minutes=29 * i, microseconds=i), f"/{i % 7}") for i in range(300)]
    clicks += [(f"u{rng.randint(0, 5)}", T0 + dt.timedelta(seconds=rng.randint(0, 10**6)), rng.choice(["/", "/a", None])) for _ in range(600)]
    clicks += [("edge", T0, "/"), ("edge", T0 + HALF_HOUR, "/"), ("edge", T0 + 2 * HALF_HOUR + dt.timedelta(microseconds=1), "/"), (None, T0, "/"), ("edge", None, "/")]
    frame = spark.createDataFrame(clicks, "user_id string, timestamp_dt timestamp, url string")
    assert as_rows(click_sessions(frame)) == expected_sessions(clicks)
    assert sum(r.clicks for r in click_sessions(frame, dt.timedelta(0)).collect()) == len(clicks) - 2
    assert click_sessions(frame.limit(0)).count() == 0


def write_log(messages, root, rows):
    messages.filter(rows).coalesce(1).write.mode("append").parquet(f"{root}/topic_messages.parquet")


# Messages made up for the test, with the fault each should have.
CLICK = '{"user_id": "u", "timestamp": "2024-12-01T10:00:00", "url": "", "event_type": "click", "more": 1}'
LISTEN = '{"user_id": "u", "track_id": "t", "timestamp": "2024-12-01T10:00:00.1234567Z"}'
MESSAGES = [
    ("clickstream_topic", CLICK, None), ("clickstream_topic", f" {CLICK}\n", None), ("clickstream_topic", None, "empty"), ("clickstream_topic", "", "empty"),
    ("clickstream_topic", CLICK.encode()[:-9] + b"\xff" + CLICK.encode()[-9:], "encoding"), ("clickstream_topic", CLICK[:-3], "json"),
    ("clickstream_topic", f"[{CLICK}]", "json"), ("clickstream_topic", CLICK + " x", "json"), ("clickstream_topic", CLICK + CLICK, "json"), ("clickstream_topic", CLICK + "," + CLICK, "json"),
    ("clickstream_topic", CLICK + "}", "json"), ("clickstream_topic", " ", "json"), ("clickstream_topic", "null", "json"), ("clickstream_topic", "{}", "field"),
    ("clickstream_topic", CLICK.replace('""', "null"), "field"), ("clickstream_topic", CLICK.replace('"u"', "7"), "field"),
    ("clickstream_topic", CLICK.replace("T10", "T25"), "time"), ("clickstream_topic", CLICK.replace("12-01", "02-30"), "time"), ("clickstream_topic", CLICK.replace(":00\"", ":00Z\""), "time"),
    ("clickstream_topic", CLICK.replace("2024-12-01T10:00:00", ""), "time"), ("clickstream_topic", CLICK.replace(":00\"", ":00\\n\""), "time"),
    ("clickstream_topic", CLICK.replace('"more"', '"url"').replace("1}", '"/"}'), None), ("clickstream_topic", CLICK.replace('"more"', '"url"'), "field"),
    ("user_events", LISTEN, None), ("user_events", LISTEN.replace(".1234567", ""), None), ("user_events", LISTEN.replace("Z", ""), "time"), ("user_events", CLICK, "field"),
    ("sensor-data", '{"sensor_id": "3", "value": 1.5}', None), ("sensor-data", '{"sensor_id": "3", "value": "1.5"}', "field"), ("sensor-data", '{"sensor_id": 3, "value": 1}', "field"),
    ("sensor-data", '{"sensor_id": "s", "timestamp": 1e9, "temperature": 1, "humidity": 2, "pressure": 3, "value": null}', None),
    ("sensor-data", '{"sensor_id": "s", "timestamp": 1e9, "temperature": 1, "humidity": null, "pressure": 3}', "field"),
]


def fault(topic, value):
    """The same rules in plain Python."""
    if not value:
        return "empty"
    try:
        found = json.loads(value.decode())
    except UnicodeDecodeError:
        return "encoding"
    except ValueError:
        return "json"
    number = lambda name: isinstance(found.get(name), (int, float)) and not isinstance(found.get(name), bool)
    if not isinstance(found, dict):
        return "json"
    texts = {"clickstream_topic": ["user_id", "timestamp", "url", "event_type"], "user_events": ["user_id", "track_id", "timestamp"], "sensor-data": ["sensor_id"]}[topic]
    if not all(isinstance(found.get(t), str) for t in texts):
        return "field"
    if topic == "sensor-data":
        return None if number("value") or all(map(number, ("timestamp", "temperature", "humidity", "pressure"))) else "field"
    form = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d" + (r"(\.\d+)?Z" if topic == "user_events" else "")
    try:
        dt.datetime.fromisoformat(found["timestamp"][:19])
        return None if re.fullmatch(form, found["timestamp"]) else "time"
    except ValueError:
        return "time"
