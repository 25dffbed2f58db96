"""Language identification by the nearest centroid.

Texts become TF-IDF vectors of hashed letter trigrams, scaled to length 1.
Counts enter by their logarithm, so a word said over and over does not drown
the rest.
For each language several centroids are clustered from labelled texts, since
one language holds several kinds of text.  A text gets the language of the
centroid it is closest to by cosine, and is rejected if even that one is
farther away than labelled texts of its length ever are.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.texts import slices

DIMENSIONS = 4096
CLUSTERS = 4            # centroids per language
LEAST_PART = 0.05       # of a language's texts that a centroid must stand for
SAMPLE = 1000           # labelled texts per language to learn from, about
SLICE_ROWS = 1000       # texts counted at once, each into ``DIMENSIONS`` numbers
UNKNOWN = "und"
# A text is rejected if its cosine is below this part of what labelled texts of its length reach on average.
REACH = 0.3

MODEL_SCHEMA = "lang string, centroid array<float>"
VERDICT = "lang_pred string, score double, rejected boolean"


@functools.cache
def _letters() -> np.ndarray:
    """Code point to lower-case letter; 0 for all that is not a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed trigrams, one row per text; what stands between words counts as one blank.

    Every text has a blank of its own before it, so each letter is the middle
    of one trigram, and only texts without a letter have none.
    """
    joined = "\0".join(["", *texts, ""])
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts) + 1), np.r_[sizes, 1])
    keep = (codes > 0) | np.r_[True, codes[:-1] > 0]
    keep[np.cumsum(sizes) - sizes] = True
    codes, owner = codes[keep], owner[keep]
    if len(codes) < 3:
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    cell = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    whole = (codes[1:-1] > 0) & (owner[:-2] == owner[1:-1])
    places = owner[1:-1][whole].astype(np.int64) * DIMENSIONS + cell[whole]
    return np.bincount(places, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Up to ``k`` centroids of unit vectors.

    They start from texts spread evenly by their distance to the common mean.
    Centroids of under ``LEAST_PART`` of the texts stand for odd or mislabelled
    ones and are dropped.
    """
    ranked = np.argsort(vectors @ unit(vectors.mean(axis=0, keepdims=True))[0], kind="stable")
    centres = vectors[ranked[np.linspace(0, len(ranked) - 1, 2 * min(k, len(ranked)) + 1).astype(int)[1::2]]]
    for _ in range(steps):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        members = np.bincount(nearest, minlength=len(centres))
        centres = unit(np.vstack([vectors[nearest == c].mean(axis=0) for c in np.flatnonzero(members)]))
    members = np.bincount(np.argmax(vectors @ centres.T, axis=1), minlength=len(centres))
    return centres[members >= min(members.max(), LEAST_PART * len(vectors))]


def _learn(sample: pd.DataFrame) -> pd.DataFrame:
    """Centroids of every language, the trigrams' weights (no language) and the usual cosines by length (``''``)."""
    sample = sample.sort_values(["lang", "text"], ignore_index=True)
    parts = slices([pa.RecordBatch.from_pandas(sample[["text"]])], rows=SLICE_ROWS)
    counts = np.vstack([trigram_counts(p.column("text").to_pylist()) for p in parts])
    some = counts.sum(axis=1) > 0
    counts, langs = counts[some], sample["lang"].to_numpy()[some]
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = unit(np.log1p(counts) * weights)
    rows = [(None, weights)]
    closest = np.zeros(len(counts))
    for lang in sorted(set(langs)):
        own = vectors[langs == lang]
        centres = cluster(own, CLUSTERS)
        closest[langs == lang] = (own @ centres.T).max(axis=1)
        rows += [(lang, c) for c in centres]
    # cosines rise with the number of trigrams n as 1 / sqrt(1 + c / n); c by the median text
    n = counts.sum(axis=1)
    rows.append(("", np.array([np.median(n * (1 / np.maximum(closest, 1e-6) ** 2 - 1)) if len(n) else 0.0])))
    return pd.DataFrame({"lang": [r[0] for r in rows], "centroid": [r[1].astype(np.float32) for r in rows]})


def learn_languages(labelled: DataFrame) -> list[tuple[str | None, np.ndarray]]:
    """Learn from documents (doc_id, text, lang); rows without text or language are left out.

    About ``SAMPLE`` texts per language are enough and bound the one task that
    clusters them.  The result has a row per centroid: it fits the driver and
    every task.
    """
    known = labelled.where("lang is not null and lang != '' and text is not null").select("doc_id", "text", "lang")
    many = known.groupBy("lang").agg(F.count("*").alias("n"))
    # by the text too: rows may share an id or have none
    draw = F.pmod(F.xxhash64(F.lit(1), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    # one row per language: small enough for every task, so only the drawn texts are shuffled
    sample = known.join(F.broadcast(many), "lang").where(draw < SAMPLE / F.col("n")).select("text", "lang")
    model = sample.groupBy().applyInPandas(_learn, MODEL_SCHEMA).collect()
    return [(r.lang, np.array(r.centroid, np.float32)) for r in model]


def predict_languages(documents: DataFrame, model: list[tuple[str | None, np.ndarray]],
                      carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document (``text``) with ``lang_pred``, the cosine as ``score``, and ``rejected``.

    Texts that are NULL or have no letter, and all texts under an empty model,
    are ``und`` with score 0 and rejected.  Between equally close languages
    the first in order wins; repeated rows are judged one by one.  The
    ``carried`` columns come along, others are ignored.
    """
    centres = [(lang, c) for lang, c in model if lang]
    names = [lang for lang, _ in centres]
    table = np.vstack([c for _, c in centres]).T if centres else np.zeros((DIMENSIONS, 1), np.float32)
    weights = next((c for lang, c in model if lang is None), np.ones(DIMENSIONS, np.float32))
    spread = float(next((c[0] for lang, c in model if lang == ""), 0.0))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows=SLICE_ROWS):
            counts = trigram_counts([t or "" for t in part.column("text").to_pylist()])
            n = counts.sum(axis=1)
            cosines = unit(np.log1p(counts) * weights) @ table
            best, score = np.argmax(cosines, axis=1), np.clip(cosines.max(axis=1), 0, 1).astype(float)
            known = (n > 0) & bool(names)
            far = ~known | (score < REACH / np.sqrt(1 + spread / np.maximum(n, 1)))
            langs = pa.array([names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carried), langs,
                                              pa.array(np.where(known, score, 0.0)), pa.array(far)], schema.names)

    schema = StructType([*documents.select(*carried).schema, *StructType.fromDDL(VERDICT)])
    return documents.select(*dict.fromkeys([*carried, "text"])).mapInArrow(judge, schema)


def held_out(key: str = "doc_id") -> Column:
    """A quarter of the rows, never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(documents.where(~held_out()))
    return predict_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score",
                                                      "rejected")
