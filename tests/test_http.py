"""Live fetching with a scripted transport (no server is started)."""

from __future__ import annotations

from tidewater.sources.http import Response, fetch_urls, fetch_with_retries

# Scripted responses made up for the test, one script per URL.
SCRIPTS = {
    "u503": [Response(503, "busy"), Response(200, "[1]")],
    "u429": [Response(429, None), Response(200, "[2]")],
    "u404": [Response(404, "gone")],
    "uto": [Response(None, None, "timed out")] * 3,
    "ubad": [Response(200, "{not json")],
}


def scripted(url, timeout):
    calls = scripted.calls.setdefault(url, 0)
    scripted.calls[url] = calls + 1
    return SCRIPTS[url][calls]


scripted.calls = {}


def test_retry_policy_and_waits():
    waits = []
    scripted.calls = {}
    out = {u: fetch_with_retries(u, scripted, sleep=waits.append) for u in SCRIPTS}
    assert (out["u503"]["status"], out["u503"]["attempts"], out["u503"]["errors"]) == (
        200, 2, [{"attempt": 1, "error": "HTTP 503"}])
    assert (out["u404"]["status"], out["u404"]["attempts"]) == (404, 1)
    assert (out["uto"]["status"], out["uto"]["attempts"]) == (None, 3)
    assert [e["error"] for e in out["uto"]["errors"]] == ["timed out"] * 3
    assert (out["ubad"]["status"], out["ubad"]["errors"]) == (200, [])
    assert waits == [5, 5, 5, 10]


def test_fetch_urls_lands_results(spark, scratch):
    def transport(url, timeout):
        return Response(200, f'[{{"u": "{url}"}}]') if url != "bad" else Response(404, None)

    urls = spark.createDataFrame([("a",), ("b",), ("bad",)], "url string")
    got = {r.url: r for r in fetch_urls(urls, f"{scratch}/landed", transport).collect()}
    assert got["a"].body == '[{"u": "a"}]' and got["bad"].status == 404 and got["bad"].attempts == 1
    assert spark.read.parquet(f"{scratch}/landed").count() == 3


def test_retry_all_retries_client_errors():
    scripted.calls = {}
    SCRIPTS["u404x"] = [Response(404, "gone"), Response(404, "gone"), Response(200, "[3]")]
    out = fetch_with_retries("u404x", scripted, sleep=lambda s: None, retry_all=True)
    assert (out["status"], out["attempts"]) == (200, 3)
