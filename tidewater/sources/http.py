"""Fetch a table of URLs over HTTP with timeouts and exponential retries.

Executors fetch their share of the URLs (``mapInPandas``); each fetch round
makes at most three attempts, waits ``delay * 2 ** (attempt - 1)`` seconds
between them, retries after 429, 5xx, timeouts and resets, and stops after a
200 or another 4xx. The results are landed (written once to the shared folder)
before anything else reads them, so later steps and retried downstream tasks
read the landed bodies instead of fetching again.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from tidewater.operators.feeds import MAX_ATTEMPTS, RETRY_DELAY_S, TIMEOUT_S

#: Columns of a landed fetch result.
FETCH_SCHEMA = ("url string, requested_at timestamp, status int, body string, attempts int, "
                "errors array<struct<attempt:int,error:string>>")


class Response(NamedTuple):
    """One attempt's outcome: a status and body, or an error without a response."""

    status: int | None
    body: str | None
    error: str | None = None


Transport = Callable[[str, float], Response]


def urllib_transport(url: str, timeout: float) -> Response:
    """GET ``url`` with the standard library; errors without a response become
    ``Response(None, None, message)``."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return Response(resp.status, resp.read().decode("utf-8", errors="replace"))
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return Response(exc.code, body)
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError, TypeError,
            AttributeError) as exc:
        return Response(None, None, f"{type(exc).__name__}: {exc}")


def _retryable(resp: Response) -> bool:
    return resp.status is None or resp.status == 429 or resp.status >= 500


def fetch_with_retries(url: str, transport: Transport, max_attempts: int = MAX_ATTEMPTS,
                       delay: float = RETRY_DELAY_S, timeout: float = TIMEOUT_S,
                       sleep: Callable[[float], None] = time.sleep, retry_all: bool = False) -> dict:
    """One fetch round: the final status and body, attempts made and one
    (attempt, error) entry per failed attempt. With ``retry_all`` every
    response but a 200 is retried."""
    errors = []
    started = pd.Timestamp.now(tz="UTC")
    resp = Response(None, None, "not fetched")
    attempt = 0
    for attempt in range(1, max_attempts + 1):
        try:
            resp = transport(url, timeout)
        except Exception as exc:
            resp = Response(None, None, f"{type(exc).__name__}: {exc}")
        if resp.status != 200:
            errors.append({"attempt": attempt,
                           "error": resp.error if resp.status is None else f"HTTP {resp.status}"})
        if resp.status == 200 or not (retry_all or _retryable(resp)):
            break
        if attempt < max_attempts:
            sleep(delay * 2 ** (attempt - 1))
    return {"url": url, "requested_at": started, "status": resp.status, "body": resp.body,
            "attempts": attempt, "errors": errors}


def fetch_urls(urls: DataFrame, landing: str, transport: Transport = urllib_transport,
               url_col: str = "url", max_attempts: int = MAX_ATTEMPTS, delay: float = RETRY_DELAY_S,
               timeout: float = TIMEOUT_S, retry_all: bool = False) -> DataFrame:
    """Fetch every URL of ``urls`` on the executors, land the results at
    ``landing`` (Parquet) and return them read back from there."""

    def fetch(batches):
        for pdf in batches:
            rows = [fetch_with_retries(u, transport, max_attempts, delay, timeout, retry_all=retry_all)
                    for u in pdf[url_col]]
            out = pd.DataFrame(rows, columns=["url", "requested_at", "status", "body", "attempts", "errors"])
            yield out.astype({"status": "Int32", "attempts": "int32",
                              "requested_at": "datetime64[us, UTC]"})

    fetched = urls.select(url_col).mapInPandas(fetch, FETCH_SCHEMA)
    fetched.write.mode("errorifexists").parquet(landing)
    return urls.sparkSession.read.parquet(landing)
