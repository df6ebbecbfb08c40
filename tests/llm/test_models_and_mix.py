"""Source mixing, the quality classifier and the language model on rows made up for the tests."""

import math
import random
from collections import Counter

import pytest

from relata.llm import language_model, mixing, quality

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def corpus(spark, rng=random.Random(6)):
    rows = [(i, " ".join(["word"] * rng.randrange(1, 60)), rng.choice(["a", "a", "a", "b", "É", "", None]), "x", 1)
            for i in range(600)]
    return spark.createDataFrame(rows + [(600, None, "a", "x", 1), (601, "", "only empty", "x", 1), rows[0]], SCHEMA)


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, total = {s: weights[i % len(weights)] for i, s in enumerate(order)}, sum(sizes.values())
    full = set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in sizes if o not in full) for s in sizes if s not in full}
        over = {s for s, t in share.items() if t > most * sizes[s]}
        if not over:
            return share | {s: most * sizes[s] for s in full}
        full |= over


def test_mix_meets_targets(spark):
    docs = corpus(spark)
    rows = mixing.mix_plan(docs).collect()
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r.size == len((r.row.text or "").split())
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * r.times
        assert 0 <= r.times <= 3
    targets = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.row.source] and r.target == pytest.approx(targets[r.row.source])
    assert all(abs(taken[s] - targets[s]) < 60 for s in sizes)
    again = {(r.row.doc_id, r.times) for r in mixing.mix_plan(docs.repartition(5)).collect()}
    assert again == {(r.row.doc_id, r.times) for r in rows}


def test_mixed_keeps_columns_and_repeats_rows(spark):
    docs = corpus(spark)
    got = mixing.mixed(docs)
    assert got.columns == docs.columns
    assert got.count() == sum(r.times for r in mixing.mix_plan(docs).collect())
    assert mixing.mixed(docs.limit(0)).count() == 0


def labelled(spark):
    rng, rows = random.Random(7), []
    for i in range(400):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randrange(5, 80))]
        rows.append((i, " ".join(words) if i % 3 else " ".join(w.upper() + "!!" for w in words), int(i % 3 > 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (None, "w1")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    return docs, labels


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark)
    model = quality.QualityModel(spark, docs, labels.filter("doc_id % 2 = 0"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", model.score(docs.text).alias("s")).collect()}
    held = [r for r in labels.filter("doc_id % 2 = 1 AND quality IS NOT NULL").collect()]
    assert sum((scores[r.doc_id] >= 0.5) == bool(r.quality) for r in held) / len(held) > 0.97
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert quality.accepted(docs, labels).columns == docs.columns


def test_quality_without_labels_or_rows(spark):
    docs, labels = labelled(spark)
    model = quality.QualityModel(spark, docs, labels.limit(0))
    assert {round(r.s, 2) for r in docs.select(model.score(docs.text).alias("s")).collect()} == {0.5}
    assert docs.limit(0).select(model.score(docs.text)).count() == 0


def test_language_model_against_exact_counts(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(0, 40))) for _ in range(200)]
    rows = [*enumerate(texts), (200, None), (200, None), (201, ""), (None, "A b NEW"), (202, "x " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = [["</end>"] + (t or "").lower().split() + ["</end>"] for _, t in rows]
    lessons = [t for (i, _), t in zip(rows, tokens) if i is not None and i < 150]
    single = Counter(w for t in lessons for w in t[1:])
    pairs = Counter(p for t in lessons for p in zip(t, t[1:]))
    total, share = sum(single.values()), lambda w: (single[w] + 0.1) / (sum(single.values()) + 0.1 * (len(single) + 1))
    read = lambda c: 2 ** int(math.log2(c)) if c else 0
    expected = sorted((str(i), len(t) - 1, sum(w in single for w in t[1:]), total, sum(math.log10(share(w)) for w in t[1:]),
                       sum(math.log10((read(pairs[v, w]) + 1000 * share(w)) / (single[v] + 1000)) for v, w in zip(t, t[1:])))
                      for (i, _), t in zip(rows, tokens))
    for options in ({}, {"slice_tokens": 1000}):
        got = sorted((str(r[0]), *r[1:]) for r in language_model.score_texts(docs, docs.filter("doc_id < 150"), **options).collect())
        assert [g[:4] for g in got] == [e[:4] for e in expected]
        assert [g[4] for g in got] == pytest.approx([e[4] for e in expected])
        assert [g[5] for g in got] == pytest.approx([e[5] for e in expected], rel=0.02)
    assert {r.score for r in language_model.score_texts(docs, docs.limit(0)).collect()} == {0.0}
    assert language_model.score_texts(docs.limit(0), docs).count() == 0


def test_no_text_is_more_than_certain(spark):
    docs = spark.createDataFrame([(i, "alpha beta") for i in range(4200)] + [(5000, "alpha"), (5001, None)], "doc_id long, text string")
    assert all(r.score <= 0 for r in language_model.score_texts(docs, docs).select("score").distinct().collect())
