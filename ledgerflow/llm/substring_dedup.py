"""Repeated passages: every run of words that already stands earlier in the corpus is removed.

A window of ``WINDOW`` words is removed wherever its words also start earlier:
in a document of smaller id, or further up in the same one.  What remains of
each passage is its first occurrence.

Documents are dealt to slices of bounded size.  Slices never meet each other
whole.  Each sends hashed keys to buckets, and a bucket answers which keys
other slices hold too:

1. Anchors.  The least hashed run of ``ANCHOR`` words in a window depends on
   the window alone, and neighbouring windows mostly share it, so there are
   few.  Windows whose anchor no other slice has occur in one slice only.
2. Windows with a shared anchor.  The answer is which of them begin in an
   earlier document of another slice.

A slice sends each key once, however often it holds it, so a passage that
stands in every document costs a bucket no more than one row per slice.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import covered, numbered, words

WINDOW = 20
ANCHOR = 8
PART_BYTES = 4_000_000  # of text in a slice, and behind the keys of a bucket

SCHEMA = "doc_id long, n_words long, n_removed long, kept string"
_DEALT = "bucket long, slice long, keys binary, firsts binary"
_ANSWER = "slice long, keys binary"


def rolled(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbours, put together from runs of 1, 2, 4, ..."""
    done, total, block, width = 0, None, hashes, 1
    while True:
        if length & width:
            n = len(hashes) - done - width + 1
            if n < 1:
                return hashes[:0]
            part = block[done:done + n]
            total = part if total is None else total[:n] * np.uint64(0x9E3779B97F4A7C15) + (part ^ (part >> np.uint64(29)))
            done += width
            if done == length:
                total = (total ^ (total >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                return total ^ (total >> np.uint64(32))
        if len(block) <= width:
            return hashes[:0]
        block = (block[:-width] * np.uint64(0xC2B2AE3D27D4EB4F + 2 * width)) ^ (block[width:] >> np.uint64(31)) ^ block[width:]
        width *= 2


def least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` neighbours."""
    width = 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (length - width)], values[length - width:]) if length > width else values


class Slice:
    """The windows of some documents, in the order of their ids."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("doc_id")
        tokens, self.starts = words(self.table.column("text").combine_chunks())
        codes, distinct = numbered(tokens)
        hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False))[codes] if len(codes) else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(self.table)), np.diff(self.starts))
        self.size = len(hashes)
        n = max(len(hashes) - WINDOW + 1, 0)
        self.at = np.flatnonzero(owner[:n] == owner[WINDOW - 1:]) if n else np.zeros(0, np.int64)
        self.windows = rolled(hashes, WINDOW)[self.at] if n else hashes[:0]
        self.anchors = least(rolled(hashes, ANCHOR), WINDOW - ANCHOR + 1)[self.at] if n else hashes[:0]
        self.docs = self.table.column("doc_id").to_numpy()[owner[self.at]]


def _deal(number: int, keys: np.ndarray, firsts: np.ndarray | None, buckets: int) -> pa.Table:
    """Sorted keys of a slice, cut by bucket."""
    bucket = keys // np.uint64((1 << 64) // buckets + 1)
    cuts = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(keys)] if len(keys) else np.zeros(1, int)
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table({"bucket": pa.array([int(bucket[a]) for a, _ in parts], pa.int64()),
                     "slice": pa.array([number] * len(parts), pa.int64()),
                     "keys": pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                     "firsts": pa.array([b"" if firsts is None else firsts[a:b].tobytes() for a, b in parts], pa.binary())})


def _meet(table: pa.Table) -> pa.Table:
    """Which keys of each slice another slice has too or, if first documents are given, has earlier."""
    blobs = table.column("keys").to_pylist()
    keys = np.frombuffer(b"".join(blobs), np.uint64)
    firsts = np.frombuffer(b"".join(table.column("firsts").to_pylist()), np.int64)
    ends = np.cumsum([len(b) // 8 for b in blobs])
    order = np.argsort(keys, kind="stable")
    fresh = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    many = np.diff(np.r_[fresh, len(keys)])
    told = np.zeros(len(keys), bool)
    told[order] = (firsts[order] > np.repeat(np.minimum.reduceat(firsts[order], fresh), many) if len(firsts)
                   else np.repeat(many > 1, many))
    answers = [keys[a:b][told[a:b]].tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]
    return pa.table({"slice": table.column("slice"), "keys": pa.array(answers, pa.binary())}).filter(
        pa.array([bool(a) for a in answers]))


def _keys(answer: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(answer.column("keys").to_pylist()), np.uint64)


def _cut(table: pa.Table, answer: pa.Table) -> pa.Table:
    """The documents of a slice without their repeated windows."""
    own = Slice(table)
    repeated = np.ones(len(own.windows), bool)
    repeated[np.unique(own.windows, return_index=True)[1]] = False
    repeated |= np.isin(own.windows, _keys(answer))
    at = own.at[repeated]
    gone = covered(at, at + WINDOW, own.size)
    kept, removed = [], []
    for text, a, b in zip(own.table.column("text").to_pylist(), own.starts[:-1], own.starts[1:], strict=True):
        said, lost = (text or "").encode("utf-8", "surrogatepass").split(), gone[a:b]
        removed.append(int(lost.sum()))
        kept.append(b" ".join(compress(said, ~lost) if removed[-1] else said))
    return pa.table({"doc_id": own.table.column("doc_id"), "n_words": pa.array(np.diff(own.starts), pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def without_repeats(documents: DataFrame, finish=None, schema: str = SCHEMA) -> DataFrame:
    """One row per document (doc_id, text): words in all, words removed, and ``kept``, the others joined by blanks.

    Words are what ASCII white space separates and are compared as they are;
    windows are judged on the input, not on what is left.  NULL, empty and
    short texts lose nothing.  Rows of the same id and text count as later
    copies of the first; other columns are ignored.  ``finish`` may turn each
    slice's result into another of the given ``schema`` before it leaves the
    task.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES + 2)
    dealt = documents.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("slice"))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        return _deal(key[0].as_py(), np.unique(Slice(table).anchors), None, parts)

    def windows(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        if not len(table):
            return _deal(0, np.zeros(0, np.uint64), None, parts)
        own = Slice(table)
        shared = np.isin(own.anchors, _keys(answer))
        keys, first = np.unique(own.windows[shared], return_index=True)
        return _deal(key[0].as_py(), keys, own.docs[shared][first], parts)

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        return (finish or (lambda t: t))(_cut(table, answer))

    slices = dealt.groupBy("slice")
    shared = slices.applyInArrow(anchors, _DEALT).groupBy("bucket").applyInArrow(_meet, _ANSWER)
    earlier = slices.cogroup(shared.groupBy("slice")).applyInArrow(windows, _DEALT).groupBy("bucket").applyInArrow(
        _meet, _ANSWER)
    return slices.cogroup(earlier.groupBy("slice")).applyInArrow(cut, schema)


def _digest(table: pa.Table) -> pa.Table:
    said = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in table.column("kept").to_pylist()]
    return table.drop_columns("kept").append_column("kept_sha256", pa.array(said, pa.string()))


def dedupe_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of what is kept."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), _digest,
                           "doc_id long, n_words long, n_removed long, kept_sha256 string")
