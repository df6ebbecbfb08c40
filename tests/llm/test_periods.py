"""Runs of repeated words against a search of every period."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from relata.llm.periods import periodic_runs, run_summaries, runs_and_rest


def expected_runs(words):
    """Every stretch that agrees with itself one period on, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in dropped]


def made_up_text(rng):
    words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 160))]
    for _ in range(rng.randint(0, 3)):
        if words:
            at, period, length = rng.randrange(len(words)), rng.randint(1, 12), rng.randint(1, 90)
            unit = words[at:at + period]
            words[at:at + length] = (unit * length)[:length]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_runs_match_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(100):
        texts = [made_up_text(rng) for _ in range(rng.randint(1, 6))]
        runs, rest = runs_and_rest([" ".join(t).encode() for t in texts])
        for words, found, left in zip(texts, runs, rest):
            assert [tuple(run) for run in found.tolist()] == expected_runs(words)
            assert left.decode().split() == without_repeats(words, expected_runs(words))


def test_fibonacci_words_and_long_runs():
    a, b = "a", "ab"
    while len(b) < 3000:
        a, b = b, b + a
    runs, _ = runs_and_rest([" ".join(b).encode(), b"x " * 100_000, b"x y " * 50_000 + b"z"])
    assert [tuple(r) for r in runs[0].tolist()] == expected_runs(list(b))
    assert runs[1].tolist() == [[0, 100_000, 1]] and runs[2].tolist() == [[0, 100_000, 2]]


def test_columns_and_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a b c " * 10), (5, "A a " * 12 + "z"), (None, "q " * 23), (4, "q " * 24)]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, runs int")
    got = docs.withColumn("found", periodic_runs(F.col("text"))).collect()
    assert [(r.doc_id, [tuple(run) for run in r.found.runs], r.found.collapsed) for r in got] == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 30, 3)], "a b c"), (5, [(0, 24, 2)], "A a z"),
        (None, [], " ".join("q" * 23)), (4, [(0, 24, 1)], "q")]
    empty = run_summaries(docs.limit(0))
    assert empty.count() == 0


def test_summary_shows_the_run_repeated_most(spark):
    text = "a b c " * 10 + "x " + "d e " * 20 + "y " + "f g " * 20  # 10 repeats, then twice 20
    docs = spark.createDataFrame([(7, text), (8, None)], "doc_id long, text string")
    seven, eight = run_summaries(docs).orderBy("id").collect()
    assert (seven.n_runs, seven.start, seven.length, seven.period, seven.exponent_milli) == (3, 31, 40, 2, 20_000)
    lines = "0,30,3\n31,40,2\n72,40,2\n"
    assert seven.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert seven.collapsed_sha256 == hashlib.sha256(b"a b c x d e y f g").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(eight)[1:] == (0, None, None, None, None, nothing, nothing)
