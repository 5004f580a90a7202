"""Text operators against brute force, exact libraries and built cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidewater.llm import contamination, language_model, near_duplicates, pieces, quality, toxicity
from tidewater.llm.components import connected_components

WORDS = [a + b for a in "ba ke li mo nu ra so ti vu ze".split() for b in "lan dor mis pet".split()]


def text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts, extra=True):
    """Rows with columns that other steps also use as names."""
    return spark.createDataFrame([(i, t, -1.0, "x") for i, t in enumerate(texts)], "doc_id long, text string, score double, ids string")


def similarity(a: str, b: str) -> float:
    def bag(t):
        w = t.lower().split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()
    x, y = bag(a), bag(b)
    return (x & y).total() / max((x | y).total(), 1)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (100, 102), (7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in (100, 101, 102)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_equal_brute_force(spark):
    base = [text(i) for i in range(6)]
    edited = [" ".join(w if k != cut else "changed" for k, w in enumerate(t.split())) for t in base[:4] for cut in (3, 30, 58)]
    texts = base + edited + base[:2] + [None, "", "one two", "One, two", "!!! ???", "la " * 3000, "la " * 2990, text(99, 20_000)]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if a and b and similarity(re.sub(r"[,!?]", " ", a), re.sub(r"[,!?]", " ", b)) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(group))
    assert all(r.kept == (r.doc_id == r.group_id) for r in rows)
    assert near_duplicates.near_duplicate_groups(documents(spark, [])).count() == 0


def test_signatures_estimate_weighted_similarity():
    import pyarrow as pa
    a, b = "ab cd ef gh ij " * 8 + text(1, 40), "ab cd ef gh ij " * 5 + text(1, 40)
    times = near_duplicates.signatures(near_duplicates.text_bags(pa.array([a, b])), 2, slots=20_000)
    assert abs((times[0] == times[1]).mean() - similarity(a, b)) < 0.02


def test_bitmaps_differ_no_more_than_shingles():
    import pyarrow as pa
    texts = [text(1, 300), text(1, 300) + " " + text(2, 40), text(3, 300), "la " * 50, "la " * 57, ""]
    maps = near_duplicates._bitmaps(near_duplicates.text_bags(pa.array(texts)), len(texts))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            sizes = [max(len(t.split()) - 4, 0) for t in (a, b)]
            common = round(sum(sizes) * similarity(a, b) / (1 + similarity(a, b)))
            assert sum(int(x).bit_count() for x in maps[i] ^ maps[j]) <= sum(sizes) - 2 * common


def test_near_copies_of_one_mould_equal_brute_force(spark):
    mould, rng = text(7, 80).split(), random.Random(3)
    texts = [" ".join("changed" + str(rng.randrange(9)) if rng.random() < 0.04 else w for w in mould) for _ in range(60)]
    group = list(range(60))
    for i in range(60):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 60
    rows = near_duplicates.near_duplicate_groups(documents(spark, texts + texts[:5])).collect()
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(group + group[:5]))


@pytest.fixture(scope="module")
def model():
    path = pieces.model_file()
    return sentencepiece.SentencePieceProcessor(model_file=path), pieces.Encoder(pieces.load_model(path))


def test_pieces_equal_the_library(model):
    library, own = model
    rng, parts = random.Random(5), [" ", "   ", "\n", "\t", "a", "the", "▁", "é", "日", "😀", "!!", "\x00", "<s>", "<0x41>", "ing", "Zürich", " " * 19]
    for _ in range(3000):
        t = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        ids = library.encode(t)
        assert np.frombuffer(own.encode(t), np.int32).tolist() == ids
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encoding_and_decoding_tables(spark, model):
    texts = [None, "", " ", "Hello  world\n", "x" * 50_000]
    rows = pieces.decode_ids(pieces.encode_texts(documents(spark, texts), pieces.model_file()), pieces.model_file()).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == [model[0].encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts] and rows[0].score == -1.0


def test_passages_are_found_and_clean_texts_are_not(spark):
    items = [text(i, n) for i, n in ((1, 30), (2, 50), (3, 8), (4, 3))]
    near = items[1].replace(items[1].split()[0], "other", 1)
    texts = [f"{text(50)} {items[0].upper()}! {text(51)}", near + " " + text(52), text(53, 500), items[2], None, "", f"zz {items[3]} zz"]
    found = contamination.find_passages(documents(spark, texts), spark.createDataFrame(
        [(10 + i, t) for i, t in enumerate([*items, None, "", "..."])], "item_id long, text string"), items_at_once=2).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found if r.item_id != 13} == {(0, 10, 60), (1, 11, 0), (3, 12, 0)}
    assert (6, 13) in {(r.doc_id, r.item_id) for r in found}
    assert contamination.find_passages(documents(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_documents_shorter_than_an_item_are_compared_whole(spark):
    item = text(1, 40).split()
    texts = [" ".join(t) for t in (item[:-1], item[1:], item[:33], item[:32], item[:20], text(2, 39).split(), item[:-1])]
    found = contamination.find_passages(documents(spark, texts), spark.createDataFrame(
        [(10, " ".join(item)), (11, text(3, 40))], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in found} == {(0, 10, 0, 39), (1, 10, 0, 39), (2, 10, 0, 33), (6, 10, 0, 39)}
    assert all(r.similarity == pytest.approx(similarity(texts[r.doc_id], " ".join(item))) for r in found)


def toxicity_model(spark, rows):
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    return toxicity.learn_toxicity(frame.drop("toxic"), frame.drop("text"))


def test_toxic_passages(spark):
    rows = [(text(i, 40) + (f" grunk{i % 5} snorf {text(i + 500, 3)}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    learnt = toxicity_model(spark, rows + [(None, 1), ("x", None)])
    texts = [text(900), text(901) + " Snorf, grunk77 " + text(902), None, "", text(903, 5000)]
    scored = toxicity.score_toxicity(documents(spark, texts), learnt).orderBy("doc_id").collect()
    assert [r.score >= toxicity.TOXIC for r in scored] == [False, True, False, False, False]
    assert scored[1].passages[0].first_word == 60 and scored[1].passages[0].n_words == 2
    empty = toxicity_model(spark, [])
    assert toxicity.score_toxicity(documents(spark, texts), empty).filter("score > 0").count() == 0


def test_every_toxic_passage_counts_repeated_words_anew(spark):
    rows = [(text(i, 40) + (f" {' '.join(random.Random(i).sample(['grunk', 'snorf', 'blarg', 'vrokk'], 2))}" if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(400)]
    learnt = toxicity_model(spark, rows)
    again = toxicity_model(spark, rows + [r for r in rows if r[1]] * 3)
    assert again.share == learnt.share == 0.25 and (again.scores == learnt.scores).all()
    passage = "grunk snorf blarg vrokk"
    singly = " ".join(f"{w} {text(i, 400)}" for i, w in enumerate(passage.split()))
    texts = [f"{text(900)} {passage} {text(901)} {passage} {text(902)}", f"{singly} {passage} {text(903)}", f"{text(904)} {passage}"]
    twice, late, once = toxicity.score_toxicity(documents(spark, texts), learnt).orderBy("doc_id").collect()
    assert [(p.first_word, p.n_words) for p in twice.passages] == [(60, 4), (124, 4)]
    assert (1604, 4) in [(p.first_word, p.n_words) for p in late.passages] and late.score >= toxicity.TOXIC
    assert max(p.score for p in late.passages) == pytest.approx(once.passages[0].score)


def test_passages_count_a_word_once_like_the_recursive_definition(monkeypatch):
    # Binary fractions add up exactly, so equal sums are equal in any order.
    monkeypatch.setattr(toxicity, "DRIFT", 0.125)

    def total(scores, names):
        seen = {n: s + toxicity.DRIFT for s, n in zip(scores, names) if s > 0}
        return sum(seen.values()) + sum(s if s <= 0 else -toxicity.DRIFT for s in scores)

    def recursive(scores, names, at=0):
        """Of equal sums the one that ends first."""
        best = max(((total(scores[i:j], names[i:j]), -j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[2], -best[1]
        return recursive(scores[:i], names[:i], at) + [(at + i, at + j)] + recursive(scores[j:], names[j:], at + j)
    rng = random.Random(4)
    for _ in range(400):
        own = [rng.randint(-1500, 2000) / 1024 for _ in range(6)]
        names = [rng.randrange(6) for _ in range(rng.randint(0, 22))]
        scores = [own[n] for n in names]
        found = toxicity.toxic_segments(np.array(scores), np.array(names, np.uint64))
        assert [s[:2] for s in found] == recursive(scores, names)
        assert all(s == pytest.approx(total(scores[a:b], names[a:b])) for a, b, s in found)


def test_segments_equal_the_recursive_definition():
    def recursive(scores, at=0):
        """The best segment, then the same to its left and right."""
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return recursive(scores[:i], at) + [(at + i, at + j)] + recursive(scores[j:], at + j)
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.uniform(-2, 1.5) for _ in range(rng.randint(0, 14))]
        assert [s[:2] for s in toxicity.best_segments(np.array(scores))] == recursive(scores)


def test_weak_labels_find_poor_texts(spark):
    good = [". ".join(text(i * 10 + k, 12).capitalize() for k in range(6)) + f" own{i} end{i}" for i in range(150)]
    poor = [text(i, 60).upper().replace(" ", "!! ") for i in range(20)] + [text(i, 60).replace(" ", "%%% ") for i in range(20, 40)]
    learnt = quality.learn_quality(documents(spark, good + poor))
    texts = [". ".join(text(k, 12).capitalize() for k in range(700, 706)), text(950, 80).upper().replace(" ", "!! "), None, ""]
    assert [r.poor > quality.POOR for r in quality.score_quality(documents(spark, texts), learnt).orderBy("doc_id").collect()] == [False, True, False, False]


def test_idle_processes_drop_their_encoder(monkeypatch):
    monkeypatch.setattr(pieces, "IDLE_SECONDS", 0.2)
    model = pieces.load_model(pieces.model_file())
    with pieces._encoder(model) as first:
        pass
    with pieces._encoder(model) as second:
        time.sleep(0.5)
        assert second is first and pieces._encoders
    time.sleep(0.5)
    assert not pieces._encoders


def test_copies_of_a_text_take_one_place_in_the_quality_sample(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "_fit", lambda sample, posteriors: fitted.append(sample) or (np.zeros(quality.BUCKETS), 0.0))
    texts = [text(i, 30) + f" own{i}" for i in range(900)]
    lowest = documents(spark, texts).orderBy(F.xxhash64("text")).first().text
    learnt = quality.learn_quality(documents(spark, texts + [lowest] * 600), training=40)
    hashes = sorted(r[0] for r in documents(spark, texts).select(F.xxhash64("text")).collect())
    assert fitted[0]["hash"].tolist() == hashes[:40]
    assert set(fitted[0]["pattern"]) <= set(learnt.posteriors)
    quality.learn_quality(documents(spark, texts[:5] + [None, ""]), training=40)
    assert len(fitted[1]) == 7
    assert quality.learn_quality(documents(spark, [])).posteriors == {}


def test_language_model_counts_and_probabilities(spark):
    texts = [text(i, 80) for i in range(60)] + [None, "", "UNSEEN words", " la\tla\n"]
    roles = [i % 10 and 1 + (i % 10 == 9) for i in range(len(texts))]
    frame = spark.createDataFrame([(i, t, r) for i, (t, r) in enumerate(zip(texts, roles))], "doc_id long, text string, role int")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"] for t in texts]
    seen = Counter(w for t, r in zip(tokens, roles) if r for w in t)
    total, rows = seen.total(), {r.doc_id: r for r in language_model.score_texts(frame, block_bytes=4000).collect()}
    for i, own in enumerate(tokens):
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert language_model.score_texts(frame.limit(0)).count() == 0


def test_language_model_totals_exceed_an_int(spark):
    names, most = language_model._pack(np.array([3, 9], np.uint64)), 2**31 - 1
    asked = spark.createDataFrame([(0, b, names, [most, 1], [most, 0]) for b in range(3)], language_model.ASKED)
    rows = asked.groupBy("part").applyInArrow(language_model._total, language_model.TOTALS).collect()
    assert [(r.counts, r.tuned) for r in rows] == [([3 * most, 3], [3 * most, 0])] * 3
    assert sum(r.tokens for r in rows) == 3 * most + 3
