"""Quality scores from random-indexing word vectors and a small neural network.

Every word has an index vector of a few random signs, drawn from its hash.  A
word's own vector adds up the index vectors of the words it stands beside in
the labelled texts, so words used alike have vectors alike.  A document is the
mean of its words' vectors, beside the share of each word form: how words are
written, how long they are, and whether the same word came shortly before.  A
two-layer network judges these features; its outputs become probabilities by a
temperature fitted on texts it did not learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import slices

SAMPLE = 2500           # labelled texts of each class to learn from, about
VOCABULARY = 4096       # most used words of the sample, which get vectors of their own
DIMENSIONS = 96
SIGNS = 6               # entries of an index vector that are not 0
BESIDE = 2              # words to each side that a word is known by
RECENT = 20             # a word counts as said again within this many words
HIDDEN = 24
CALIBRATION = 0.2       # of the sample, to fit the temperature on
THRESHOLD = 0.5

# How a word is written: what it is made of and, for letters, its length up to 1, 3, 7, 15 or more.  The last counts
# words said again.
FORMS = ("marks", "digits", *(f"{kind} {size}" for kind in ("capitals", "title", "small") for size in (1, 3, 7, 15, 16)), "again")
FAR = 4.0               # a feature counts as at most this many standard deviations from the mean

_WORD = re.compile(r"\w+|[^\w\s]+")
_POOLED = 1 << 14       # words whose vectors are added up at once

SCHEMA = "doc_id long, score double, predicted int"
MODEL_SCHEMA = "name string, shape array<int>, weights array<float>"


def index_vectors(names: Iterable[str]) -> np.ndarray:
    """One row of ``SIGNS`` random signs per name, the same in every process."""
    hashes = pd.util.hash_array(np.array(list(names), object), categorize=False)
    out = np.zeros((len(hashes), DIMENSIONS), np.float32)
    for k in range(SIGNS):
        hashes = hashes * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
        drawn = (hashes >> np.uint64(33)).astype(np.int64)
        np.add.at(out, (np.arange(len(out)), drawn // 2 % DIMENSIONS), drawn % 2 * 2.0 - 1)
    return out


def form(word: str) -> int:
    """The place in ``FORMS`` of how a word is written."""
    if not word[0].isalnum():
        return 0
    if word.isdigit():
        return 1
    kind = 2 if len(word) > 1 and word.isupper() else 3 if word[0].isupper() else 4
    return 5 * (kind - 2) + 1 + min(len(word).bit_length(), 5)


class Words:
    """The words of a batch of texts: codes of distinct words, the text each word is from, and repeats."""

    def __init__(self, texts: list[str | None]):
        said = [_WORD.findall(t or "") for t in texts]
        self.texts = len(said)
        self.owner = np.repeat(np.arange(len(said)), [len(s) for s in said])
        coded = pa.array([w for s in said for w in s], pa.string()).dictionary_encode()
        self.codes, self.written = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        order = np.argsort(self.codes, kind="stable")
        near = (np.diff(self.codes[order]) == 0) & (np.diff(order) <= RECENT) & (np.diff(self.owner[order]) == 0)
        self.again = np.zeros(len(order), bool)
        self.again[order[1:][near]] = True


class Vectors:
    """Word vectors, and the means of texts by them."""

    def __init__(self, names: list[str], vectors: np.ndarray):
        self.names, self.vectors = names, vectors
        self.place = {name: i for i, name in enumerate(names)}

    @classmethod
    def learn(cls, words: Words) -> Vectors:
        lower = pa.array([w.lower() for w in words.written], pa.string()).dictionary_encode()
        codes, names = lower.indices.to_numpy()[words.codes], lower.dictionary.to_pylist()
        uses = np.bincount(codes, minlength=len(names))
        chosen = np.lexsort((np.arange(len(names)), -uses))[:VOCABULARY]
        index = index_vectors(names)
        # a very common neighbour says little about a word
        index /= np.sqrt(uses)[:, None]
        place = np.full(len(names), -1)
        place[chosen] = np.arange(len(chosen))
        total = np.zeros((len(chosen), DIMENSIONS), np.float32)
        for step in range(1, BESIDE + 1):
            same = words.owner[step:] == words.owner[:-step]
            for at, by in ((codes[step:], codes[:-step]), (codes[:-step], codes[step:])):
                ok = same & (place[at] >= 0)
                pairs, many = np.unique(place[at[ok]].astype(np.int64) * len(names) + by[ok], return_counts=True)
                for a in range(0, len(pairs), _POOLED):
                    p, m = pairs[a:a + _POOLED], many[a:a + _POOLED]
                    np.add.at(total, p // len(names), index[p % len(names)] * m[:, None])
        total /= np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-6)
        return cls([names[i] for i in chosen], total)

    def means(self, words: Words) -> np.ndarray:
        """One row per text: the mean vector of its words and the share of every form; zeros for a text without words."""
        own = np.array([self.place.get(w.lower(), -1) for w in words.written], np.int64)
        table = np.zeros((2 * len(own), DIMENSIONS + len(FORMS)), np.float32)
        known = np.flatnonzero(own >= 0)
        table[known, :DIMENSIONS] = self.vectors[own[known]]
        table[np.arange(len(own)), [DIMENSIONS + form(w) for w in words.written]] = 1
        table[len(own):] = table[:len(own)]
        table[len(own):, -1] = 1
        out = np.zeros((words.texts, table.shape[1]))
        pairs, many = np.unique(words.owner * len(table) + words.codes + words.again * len(own), return_counts=True)
        for a in range(0, len(pairs), _POOLED):
            owner, code = np.divmod(pairs[a:a + _POOLED], len(table))
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            out[owner[first]] += np.add.reduceat(table[code] * many[a:a + _POOLED, None], first)
        return out / np.maximum(np.bincount(words.owner, minlength=words.texts), 1)[:, None]


def train(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 1500, rate: float = 0.01,
          decay: float = 1e-3) -> list[np.ndarray]:
    """Weights of a network with one hidden layer, by Adam on the weighted log loss."""
    rng = np.random.default_rng(1)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        hidden = np.tanh(x @ layers[0] + layers[1])
        error = weight * (probability(hidden @ layers[2] + layers[3], 1.0) - y)
        back = np.outer(error, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2], error.sum(keepdims=True)]
        for w, m, v, g in zip(layers, first, second, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return layers


def standard(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features in standard deviations, ``FAR`` at most.

    A text of few different words has a mean vector far from all others, which
    would drown its forms.  So that part counts as no longer than usual.
    """
    out = np.clip((x - centre) / scale, -FAR, FAR)
    length = np.linalg.norm(out[:, :DIMENSIONS], axis=1, keepdims=True) / len(FORMS) ** 0.5
    out[:, :DIMENSIONS] /= np.maximum(length, 1)
    return out


def margin(x: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    return np.tanh(x @ layers[0] + layers[1]) @ layers[2] + layers[3]


def probability(margins: np.ndarray, temperature: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins / temperature, -30, 30)))


def temperature(margins: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """The temperature from 1/8 to 8 at which the probabilities fit the labels best.

    A label counts as one more text of each class would have it, so that a
    clean split of few texts is not taken for certainty.
    """
    choices = 2.0 ** np.linspace(-3, 3, 61)
    p = np.clip(probability(margins, choices[:, None]), 1e-12, 1 - 1e-12)
    sure = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    return float(choices[np.argmin(-(weight * (sure * np.log(p) + (1 - sure) * np.log1p(-p))).sum(axis=1))])


def _learn(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values(["quality", "text"], ignore_index=True)
    words = Words(sample["text"].tolist())
    vectors = Vectors.learn(words)
    x, y = vectors.means(words), sample["quality"].to_numpy(float)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = standard(x, centre, scale)
    # each class weighs as it does among all labelled texts
    weight = sample["weight"].to_numpy() / sample["weight"].sum()
    held = np.random.default_rng(2).random(len(x)) < CALIBRATION
    if held.all() or not held.any():
        held[:] = False
    layers = train(x[~held], y[~held], weight[~held] / weight[~held].sum())
    heat = temperature(margin(x[held], layers), y[held], weight[held]) if held.any() else 1.0
    parts = {"vectors": vectors.vectors, "centre": centre, "scale": scale, "temperature": np.array([heat]),
             **{f"layer {i}": w for i, w in enumerate(layers)}, **{f"word {w}": np.zeros(0) for w in vectors.names}}
    return pd.DataFrame({"name": list(parts), "shape": [list(w.shape) for w in parts.values()],
                         "weights": [w.ravel().astype(np.float32) for w in parts.values()]})


def learn_quality(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """Learn from documents (doc_id, text) that have a label (doc_id, quality) of 0 or 1.

    About ``SAMPLE`` labels of each class are drawn before any text is read.
    That bounds the list of ids sent to every task and the one task that
    learns.  Repeated labels count once; those without a text teach nothing.
    None if there is nothing to learn from.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    many = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    part = F.when(F.col("quality") == 1, min(1.0, SAMPLE / max(many.get(1, 0), 1))).otherwise(min(1.0, SAMPLE / max(many.get(0, 0), 1)))
    draw = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.where(draw < part).select("doc_id", "quality", (1 / part).alias("weight"))
    sample = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").drop("doc_id")
    rows = sample.groupBy().applyInPandas(_learn, MODEL_SCHEMA).collect()
    return {r.name: np.array(r.weights, np.float32).reshape(r.shape) for r in rows} or None


def score_quality(documents: DataFrame, model: dict[str, np.ndarray] | None) -> DataFrame:
    """One row per document (doc_id, text): ``score`` from 0 to 1 and ``predicted``, 1 from ``THRESHOLD`` on.

    Texts are read whole.  A NULL, empty or blank text is judged by the zero
    vector; without a model every score is 0; repeated rows are scored one by
    one; other columns are ignored.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = Vectors([n[5:] for n in model if n.startswith("word ")], model["vectors"]) if model else None
        layers = [model[f"layer {i}"] for i in range(4)] if model else []
        for part in slices(batches, limit=1_000_000):
            score = np.zeros(part.num_rows)
            if model:
                x = vectors.means(Words(part.column("text").to_pylist()))
                score = probability(margin(standard(x, model["centre"], model["scale"]), layers), model["temperature"][0])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score.astype(float)), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def held_out(key: str = "doc_id") -> Column:
    """A third of the rows, never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model of the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where(~held_out())
    model = learn_quality(documents, labels)
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
