"""Toxicity by compression distance.

Zstandard dictionaries hold wording typical of toxic texts, as many as it
takes, and another one the most common wording of ordinary texts.  Each window of a text (a word with its blanks) is
compressed with all.  A window that a toxic dictionary makes much shorter
is close to toxic wording, including spellings and compounds that no list has.
The closest window decides, by a threshold curve fitted to labelled texts.

Compressed lengths are whole bytes, too coarse for short words.  Letters are
therefore written in two bytes, behind a run of blanks that costs the same in
every dictionary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.language import held_out
from ledgerflow.llm.texts import slices

TOXIC_SAMPLE, ORDINARY_SAMPLE = 1500, 4000  # labelled texts to learn from, about
DICTIONARY_BYTES = 2048                     # of wording in each dictionary
FREQUENT = 0.005                            # wording counts as common from this many uses per text
SHARED = 5                                  # letters and blanks in a row that a window must share with toxic wording
THRESHOLD = 0.3
LEAD = b" " * 64

MODEL_SCHEMA = "ordinary binary, toxic array<binary>, nearness array<double>, score array<double>"
SCHEMA = "doc_id long, score double, predicted int"

_PARAMETERS = {"window_log": 13, "hash_log": 11, "chain_log": 11, "search_log": 4, "min_match": 4, "target_length": 32,
               "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_dict_id": False,
               "format": zstandard.FORMAT_ZSTD1_MAGICLESS}


def _wide(text: bytes) -> bytes:
    out = bytearray(2 * len(text))
    out[::2], out[1::2] = text, text.translate(bytes(c ^ 0x95 for c in range(256)))
    return bytes(out)


class Windows:
    """Nearness of windows to toxic wording: the part of its compressed length that the best toxic dictionary saves."""

    def __init__(self, ordinary: bytes, toxic: list[bytes]):
        parameters = zstandard.ZstdCompressionParameters(**_PARAMETERS)
        self.coders = []
        for wording in (ordinary, *toxic):
            held = zstandard.ZstdCompressionDict(_wide(wording) or LEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=parameters)
            self.coders.append(zstandard.ZstdCompressor(dict_data=held, compression_params=parameters))
        self.blank = [len(c.compress(LEAD)) for c in self.coders]
        self.known: dict[bytes, float] = {}
        self.shared = ahocorasick.Automaton()
        for run in {held[i:i + SHARED] for held in toxic for i in range(len(held) - SHARED + 1)}:
            if b" " not in run[1:-1]:
                self.shared.add_word(run.decode("latin-1"), True)
        if len(self.shared):
            self.shared.make_automaton()

    def nearness(self, window: bytes) -> float:
        if window not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            data = LEAD + _wide(window)
            plain, *toxic = (len(c.compress(data)) - b for c, b in zip(self.coders, self.blank, strict=True))
            self.known[window] = (plain - min(toxic)) / max(plain, 1)
        return self.known[window]

    def closest(self, text: str | None) -> float:
        """Nearness of the text's closest window; 0 if none shares a run of letters with toxic wording."""
        if not text or not len(self.shared):
            return 0.0
        data = b" " + b" ".join(text.lower().encode("utf-8", "surrogatepass").split()) + b" "
        best, done = 0.0, 0
        for last, _ in self.shared.iter(data.decode("latin-1")):
            if last > done:
                done = data.index(b" ", last - 1)
                best = max(best, self.nearness(data[data.rindex(b" ", 0, last - 1):done + 1]))
        return best


def _uses(texts: Iterable[str]) -> Counter[bytes]:
    """In how many ways each word is used: after how many different words.  Copies of a text add nothing."""
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        said = text.lower().encode("utf-8", "surrogatepass").split()
        pairs.update(zip([b"", *said], said, strict=False))
    return Counter(word for _, word in pairs)


def _wording(uses: Counter[bytes], texts: int, other: Counter[bytes], others: int, lead: float, chance: float) -> list[bytes]:
    """The common words used at least exp(``lead``) times as often as in the other texts, in dictionaries.

    The most common stand last in the last dictionary.

    Among very many words some lean to one side by luck; ``chance`` is how
    many such words may be expected.
    """
    expected = texts / max(texts + others, 1)
    luck = math.log(max(len(uses), 1) / chance)
    often = [w for w, n in uses.items() if n >= max(3, FREQUENT * texts)
             and math.log((n + 0.5) / texts) - math.log((other[w] + 0.5) / max(others, 1)) > lead
             and (lead < 0 or n * math.log(n / (n + other[w]) / expected) > luck)]
    held: list[bytes] = []
    for word in sorted(often, key=lambda w: (uses[w], w), reverse=True):
        if held and len(held[-1]) + len(word) < DICTIONARY_BYTES:
            held[-1] = b" " + word + held[-1]
        else:
            held.append(b" " + word + b" ")
    return held[::-1]


def rising(values: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence by least squares: falling neighbours share their mean."""
    blocks: list[list[float]] = []
    for v in values:
        blocks.append([float(v), 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, m), (b, n) = blocks[-2:]
            blocks[-2:] = [[(a * m + b * n) / (m + n), m + n]]
    return np.repeat([b[0] for b in blocks], [int(b[1]) for b in blocks])


def _learn(sample: pd.DataFrame) -> pd.DataFrame:
    sample = sample.sort_values(["toxic", "text"], ignore_index=True)
    toxic, ordinary = (sample["text"][sample["toxic"] == label] for label in (1, 0))
    uses, others = _uses(toxic), _uses(ordinary)
    plain = _wording(others, len(ordinary), uses, len(toxic), -1.0, 1.0)[-1:] or [b""]
    harmful = _wording(uses, len(toxic), others, len(ordinary), 2.0, 0.1)
    windows = Windows(plain[0], harmful)
    near = np.array([windows.closest(t) for t in sample["text"]])
    steps = np.unique(near)
    at = np.searchsorted(steps, near)
    # each class weighs as it does among all labelled texts
    weight = sample["weight"].to_numpy()
    share = np.bincount(at, weight * (sample["toxic"] == 1)) / np.bincount(at, weight)
    return pd.DataFrame({"ordinary": plain, "toxic": [harmful], "nearness": [steps],
                         "score": [np.clip(rising(share), 0, 1)]})


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> dict | None:
    """Learn from documents (doc_id, text) that have a label (doc_id, toxic) of 0 or 1.

    About ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` labels are drawn before any
    text is read.  That bounds the list of ids sent to every task and the one
    task that learns.  Repeated labels count once; those without a text teach
    nothing.  None if there is nothing to learn from.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    many = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    parts = {1: min(1.0, TOXIC_SAMPLE / max(many.get(1, 0), 1)), 0: min(1.0, ORDINARY_SAMPLE / max(many.get(0, 0), 1))}
    part = F.when(F.col("toxic") == 1, parts[1]).otherwise(parts[0])
    draw = F.pmod(F.xxhash64(F.lit(4), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.where(draw < part).select("doc_id", "toxic", (1 / part).alias("weight"))
    sample = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").drop("doc_id")
    rows = sample.groupBy().applyInPandas(_learn, MODEL_SCHEMA).collect()
    return rows[0].asDict() if rows else None


def score_toxicity(documents: DataFrame, model: dict | None) -> DataFrame:
    """One row per document (doc_id, text): ``score`` from 0 to 1 and ``predicted``, 1 from ``THRESHOLD`` on.

    Texts are read whole.  A NULL or empty text has no window and gets the
    score of texts without any toxic wording; without a model every score is
    0; repeated rows are scored one by one; other columns are ignored.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(bytes(model["ordinary"]), [bytes(held) for held in model["toxic"]]) if model else None
        for part in slices(batches):
            near = [windows.closest(t) if windows else 0.0 for t in part.column("text").to_pylist()]
            score = np.interp(near, model["nearness"], model["score"]) if model else np.zeros(len(near))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    model = learn_toxicity(documents, labels)
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
