"""Quality scores, whitening and periodic runs against held-out labels, numpy and plain loops; all rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerflow.llm import periodic_runs, quality_classifier, whitening

DOCS = "doc_id long, text string"


# -- periodic runs -------------------------------------------------------------------

def plain_runs(said):
    """All runs by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(said) // 3 + 1):
        at = 0
        while at + period < len(said):
            first = at
            while at + period < len(said) and said[at] == said[at + period]:
                at += 1
            if (length := at - first + period) >= max(24, 3 * period) and at > first:
                found.setdefault((first, length), period)
            at += 1
    return sorted((first, length, period) for (first, length), period in found.items())


def repetitive(rng):
    said = rng.choices("abcd", k=rng.randint(0, 40))
    for _ in range(rng.randint(0, 4)):
        part = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklm", k=rng.randint(1, 45))
        said += (part * 9)[:rng.randint(1, 6 * len(part))] + rng.choices("abcd", k=rng.randint(0, 5))
    return said


def test_periodic_runs_against_a_plain_loop(spark):
    rng = random.Random(3)
    docs = [(i, repetitive(rng)) for i in range(400)]
    docs += [(900, list("ab") * 12), (901, list("ab") * 11 + ["a"]), (902, ["x"] * 24), (903, ["x"] * 23), (904, ["x"] * 5000)]
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(
        spark.createDataFrame([(i, " ".join(s)) for i, s in docs], DOCS)).collect()}
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, said in docs:
        runs = plain_runs(said)
        assert [tuple(r) for r in got[i].runs] == runs, i
        gone = {k for first, length, period in runs for k in range(first + period, first + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(said) if k not in gone)


def test_run_figures_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (None, " \n"), (3, "ü " * 30), (3, "ü " * 30), (4, "a b " * 15 + "c d e f " * 15)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], DOCS + ", runs int")
    got = periodic_runs.run_figures(docs).collect()
    assert sorted((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got if r.n_runs) == [
        (3, 1, 0, 30, 1, 30000), (3, 1, 0, 30, 1, 30000), (4, 2, 0, 30, 2, 15000)]
    assert len(got) == 6 and all(r.start is None and r.runs_sha256 for r in got if not r.n_runs)
    assert not periodic_runs.run_figures(docs.limit(0)).collect()


# -- whitening -------------------------------------------------------------------------

def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, v array<double>, extra string")


def test_whitening_against_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 60)     # many blocks
    monkeypatch.setattr(whitening, "BLOCKS_ADDED", 3)
    rng = np.random.default_rng(7)
    x = rng.normal(size=(301, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 1e5
    good = [(i, row.tolist(), "x") for i, row in enumerate(x)]
    bad = [(-1, None, "a"), (-2, [], "b"), (-3, [1.0, None, 1.0, 1.0, 1.0, 1.0], None), (-4, [float("nan")] * 6, "c"),
           (-5, [float("-inf")] * 6, "c"), (-6, [1.0, 2.0], "short")]
    result = whitening.whiten(vectors(spark, good + bad).repartition(5), "v", 4)
    rows = sorted(result.rows.collect())
    assert [r.vec_id for r in rows] == list(range(301)) and result.rows.columns == ["vec_id", "v", "extra", "whitened"]
    centred = x - x.mean(axis=0)
    variance, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, :1:-1] / np.sqrt(variance[:1:-1])
    got = np.array([r.whitened for r in rows])
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-8
    assert np.allclose(result.explained, variance[:1:-1] / variance.sum()) and result.identity_error < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], "a")] * 3])
def test_whitening_without_variance(spark, rows):
    result = whitening.whiten(vectors(spark, rows), "v")
    assert result.explained == [] and [r.whitened for r in result.rows.collect()] == [[]] * (3 if len(rows) == 3 else 0)


def test_whitened_components_are_exact(spark):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=5).astype(np.float32).tolist()) for i in range(50)] + [(99, None)]
    got = whitening.whitened_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(got) == 250 and {r.n for r in got} == {50}
    x = np.array([[int(np.floor(1024 * np.float64(np.float32(c)))) + 100000 for c in v] for _, v in rows[:-1]])
    apart = ((50 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r.deviation == apart[r.vec_id] for r in got)
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(empty).collect() == []


# -- quality ---------------------------------------------------------------------------

def labelled_texts(n=400, seed=4):
    """Ordinary sentences, and texts that shout, repeat themselves or are full of marks."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(500)]
    rows = []
    for i in range(n):
        said = [rng.choice(vocabulary[:40] if rng.random() < 0.5 else vocabulary) for _ in range(rng.randint(20, 200))]
        good = int(rng.random() < 0.7)
        if not good:
            kind = i % 3
            said = [w.upper() + "!!" for w in said] if kind == 0 else said[:2] * len(said) if kind == 1 else [w + "##" for w in said]
        rows.append((i, " ".join(said), good))
    return rows


def test_quality_of_held_out_texts(spark):
    rows = labelled_texts()
    docs = spark.createDataFrame([r[:2] for r in rows], DOCS)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2], "doc_id long, quality long")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (None, "a b"), (1002, "ab cde " * 40000)], DOCS)
    model = quality_classifier.learn_quality(docs, labels.unionAll(labels))
    got = quality_classifier.score_quality(docs.unionAll(odd).withColumn("score", docs["doc_id"]), model).collect()
    assert len(got) == len(rows) + 4 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {r[0]: r[2] for r in rows if r[0] % 2 == 0}
    right = [r.predicted == truth[r.doc_id] for r in got if r.doc_id in truth]
    assert np.mean(right) > 0.97


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], DOCS)
    none = spark.createDataFrame([(2, 1), (None, 0), (1, 5)], "doc_id long, quality long")
    assert quality_classifier.learn_quality(docs, none) is None
    assert [tuple(r) for r in quality_classifier.score_quality(docs, None).collect()] == [(1, 0.0, 0)]


def test_temperature_softens_margins_that_are_too_sure():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=4000) * 3
    y = (rng.random(4000) < quality_classifier.probability(margins, 1.0)).astype(float)
    assert quality_classifier.temperature(4 * margins, y, np.ones(4000)) == pytest.approx(4, rel=0.2)
