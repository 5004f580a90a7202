"""Stages of the corpus pipeline on rows without clean keys. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tidewater.session import DEFAULT_CONF

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["tea", "boat", "rain", "lamp", "hill", "song", "door", "milk", "bird", "road"]) + str(rng.randint(0, 9)) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_near_copies_go_whatever_their_ids(spark):
    first, second, third = text(1), text(2), text(3)
    copy = first + " more"
    rows = [(1, first), (1, first), (2, second), (2, copy), (None, third), (None, third + " more"), (3, None), (3, None), (4, "")]
    found = kept(corpus_pipeline.drop_near_copies(spark, documents(spark, rows), ""))
    assert len(found) == 5 and set(found) <= set(rows)
    assert sum(t in (first, copy) for _, t in found) == 1 and sum((t or "").startswith(third) for _, t in found) == 1
    assert (2, second) in found and (3, None) in found and (4, "") in found
    assert corpus_pipeline.drop_near_copies(spark, documents(spark, []), "").count() == 0


def test_benchmark_texts_go_whatever_their_ids(spark, scratch):
    item = text(9, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{text(4)} {item}"), (1, text(5)), (None, item), (None, text(6)), (2, None)]
    found = corpus_pipeline.drop_contaminated(spark, documents(spark, rows), scratch)
    assert kept(found) == sorted([rows[1], rows[3], rows[4]], key=str) and found.columns == documents(spark, []).columns
    assert corpus_pipeline.drop_contaminated(spark, documents(spark, []), scratch).count() == 0


def test_every_stage_gets_its_texts_in_small_batches(spark, scratch):
    spark.createDataFrame([(1, text(9, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(i, text(i)) for i in range(4)])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    try:
        for name, stage in corpus_pipeline.STAGES:
            spark.conf.set(setting, "10000")
            stage(spark, docs, scratch)
            assert spark.conf.get(setting) == DEFAULT_CONF[setting], name
    finally:
        spark.conf.set(setting, DEFAULT_CONF[setting])
