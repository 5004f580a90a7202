"""Passages that repeat themselves: runs of words with a fixed period.

A run is a stretch of words in which every word equals the one a period before it, for
``repeats`` periods at least. Runs are found by seeds. Periods are taken in doubling
ranges (1, 2-3, 4-7, ...). A run whose period lies in the range from p on matches itself,
one period further on, over ``repeats - 1`` times p words at least, so grams of that many
words are indexed. Such a gram is longer than the period, so within a run its next
occurrence in the text lies exactly one period on: only neighbouring occurrences are
looked at, never all pairs of them. A seed is extended both ways along its lag, and a
table of how far each lag is covered keeps other seeds of the stretch from being extended
again. Longer grams are looked up only where the shorter ones they consist of repeat, so
ordinary text costs about one index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import Words, bounded, hash_words, mix, split_words, text_bytes

#: Fewest words of a run and fewest periods that it holds.
FEWEST_WORDS, REPEATS = 6, 4

RUNS = "array<struct<start: long, length: long, period: long>>"


def _seeds(hashes: np.ndarray, words: Words, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each range of periods, positions whose gram comes again one such lag later, and
    the lags; a seed that only continues the one before it is left out."""
    owners = words.owners()
    room = words.ends[owners] - np.arange(len(hashes))
    grams, low, width = hashes, 1, repeats - 1
    for j in range(1, width):
        grams = mix(grams ^ mix(np.append(hashes[j:], np.zeros(min(j, len(hashes)), np.uint64)), j))
    at = np.flatnonzero(room >= width)
    while len(at):
        keys = mix(grams[at] ^ mix(owners[at].astype(np.uint64), 11))
        order = np.argsort(keys, kind="stable")
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        here, following = at[order[same]], at[order[same + 1]]
        lags = following - here
        keep = np.flatnonzero((lags >= low) & (lags < 2 * low))
        keep = keep[np.lexsort((here[keep], lags[keep]))]
        positions, lags = here[keep], lags[keep]
        fresh = np.ones(len(keep), bool)
        fresh[1:] = (lags[1:] != lags[:-1]) | (positions[1:] != positions[:-1] + 1)
        yield positions[fresh], lags[fresh]
        repeated = np.zeros(len(hashes) + width, bool)
        repeated[here] = repeated[following] = True
        at = np.flatnonzero(repeated[:-width] & repeated[width:] & (room >= 2 * width))
        longer = grams.copy()
        longer[at] = mix(grams[at] ^ mix(grams[at + width], 12))
        grams, low, width = longer, 2 * low, 2 * width


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of leading elements that are equal in both, which have one length."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done:done + step] != b[done:done + step]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return len(a)


def word_runs(hashes: np.ndarray, words: Words, fewest: int = FEWEST_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """Rows (text, first word, length, period) of all runs in a batch, in that order; the
    first word is a position in the batch."""
    found, covered = [], {}
    owners, firsts = words.owners(), words.ends - words.counts()
    for positions, lags in _seeds(hashes, words, repeats):
        for at, lag in zip(positions.tolist(), lags.tolist()):
            if at < covered.get(lag, 0):
                continue
            text = int(owners[at])
            first, end = int(firsts[text]), int(words.ends[text])
            onward = _agreement(hashes[at:end - lag], hashes[at + lag:end])
            back = _agreement(hashes[first:at][::-1], hashes[first + lag:at + lag][::-1])
            covered[lag] = at + onward
            if onward + back + lag >= max(fewest, repeats * lag):
                found.append((text, at - back, onward + back + lag, lag))
    return np.array(sorted(found, key=lambda r: (r[1], r[3])), np.int64).reshape(-1, 4)


def _collapsed(words: Words, runs: np.ndarray) -> pa.Array:
    """The texts without what runs repeat: their words joined by single spaces."""
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, runs[:, 1] + runs[:, 3], 1)
    np.add.at(edges, runs[:, 1] + runs[:, 2], -1)
    stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    owners = words.owners()[stay]
    begins, ends = words.starts[stay], words.starts[stay] + words.lengths[stay]
    inner = np.zeros(len(stay), bool)
    inner[:-1] = owners[1:] == owners[:-1]
    data = words.data.copy()
    data[ends[inner]] = ord(" ")
    ends = ends + inner
    bounds = np.zeros(len(data) + 1, np.int8)
    bounds[begins] += 1
    bounds[ends] -= 1
    sizes = np.append(0, np.cumsum(ends - begins))
    offsets = np.append(0, sizes[np.searchsorted(owners, np.arange(len(words.ends)), "right")]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words.ends), pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(bounds[:-1], dtype=np.int8) > 0]))


def find_runs(docs: DataFrame, fewest: int = FEWEST_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Periodic runs of the texts of ``docs`` (``doc_id long, text string``; more columns
    are ignored).

    Words are what stands between white space, compared exactly. A run has ``fewest``
    words and ``repeats`` (3 at least) of its smallest periods, or more, and no neighbouring word
    continues it. Returns one row per row of ``docs``: ``doc_id``, ``runs`` (first word
    from 0, length and period in words, by first word, then period) and ``collapsed
    string``, the text's words joined by single spaces without those that a run holds
    after its first period. Repeated rows and NULL ids are rows like others; a NULL or
    empty text has no runs and collapses to an empty text. An empty table gives no rows.
    """
    if repeats < 3:
        raise ValueError("a run holds its period 3 times at least")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            column = batch.column("text")
            words = split_words(column)._replace(data=text_bytes(column)[0])
            runs = word_runs(hash_words(words), words, fewest, repeats)
            starts = runs[:, 1] - (words.ends - words.counts())[runs[:, 0]]
            rows = pa.StructArray.from_arrays([pa.array(starts), pa.array(runs[:, 2]), pa.array(runs[:, 3])], ["start", "length", "period"])
            offsets = np.searchsorted(runs[:, 0], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), rows), _collapsed(words, runs)],
                                  names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")


def _more_periods(best: Column, run: Column) -> Column:
    return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)


def summarize_runs(found: DataFrame) -> DataFrame:
    """Figures of what :func:`find_runs` returns, by document: ``n_runs``; ``start``,
    ``length``, ``period`` and ``exponent_milli`` (thousandths of length by period) of the
    run with most periods (the first of equals), NULL without runs; and digests of all
    runs, a line ``start,length,period`` each, and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.reduce("runs", F.lit(None).cast(RUNS[len("array<"):-1]), _more_periods)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
