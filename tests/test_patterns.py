"""Search terms and percentages against plain-Python versions, on random input."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from tidewater.functions.numeric import safe_percent
from tidewater.functions.patterns import contains_pattern


def py_contains(text: str, term: str) -> bool:
    """``%term%`` with % and _ as wildcards; a backslash makes %, _ or a
    backslash literal and is dropped before any other character."""
    parts, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 == len(term):
                parts.append(re.escape("\\"))
                i += 1
            else:
                parts.append(re.escape(term[i + 1]))
                i += 2
        elif ch == "%":
            parts.append(".*")
            i += 1
        elif ch == "_":
            parts.append(".")
            i += 1
        else:
            parts.append(re.escape(ch))
            i += 1
    return re.search("".join(parts), text, flags=re.DOTALL) is not None


def test_like_terms_match_python(spark):
    rng = random.Random(11)
    alphabet = ["a", "b", "%", "_", "\\", "Đ"]
    pairs = []
    for _ in range(600):
        term = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4)))
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))
        pairs.append((text, term, contains_pattern(term)))
    df = spark.createDataFrame(pairs, "text string, term string, pattern string")
    got = df.select("text", "term", F.expr("text LIKE pattern ESCAPE '\\\\'").alias("hit")).collect()
    for r in got:
        assert r.hit == py_contains(r.text, r.term), (r.text, r.term)


def test_percentages_match_exact_fractions(spark):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 1000), rng.randint(1, 1000)) for _ in range(800)]
    pairs += [(1, 8), (1, 16), (1, 32), (1, 64), (5, 400), (7, 200)]
    df = spark.createDataFrame(pairs, "p long, w long")
    got = df.select("p", "w", safe_percent(F.col("p"), F.col("w")).alias("r")).collect()
    for r in got:
        exact = Fraction(100 * r.p, r.w)
        want = Fraction(int(exact * 100 + Fraction(1, 2)), 100)
        assert r.r == float(want), (r.p, r.w, r.r, float(want))
