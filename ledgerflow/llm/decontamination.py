"""Benchmark passages in documents, also with small edits.

If a passage of m characters stands in a text with at most k edits, the two
share at least m - q + 1 - k * q runs of q characters, all within k diagonals
of the text-by-passage table.  Shared runs are therefore counted in
overlapping bands of diagonals; only bands that reach the bound are aligned,
and the alignment decides.

Passages of over ``PIECE`` characters are also searched in pieces of that
length, each with edits of its own, so a quotation of a part is found too.

Case, ASCII punctuation and the width of white space are ignored.  Characters
are UTF-8 bytes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.texts import slices

Q = 12
EDITS = 0.05                  # of a passage's characters
PIECE = 120                   # characters; pieces overlap by half, so half as many again in a row are always found
PASSAGE_BYTES = 1_500_000     # of passages searched in one pass over the documents
_PUNCTUATION = string.punctuation.encode()
_TABLE_BITS = 22

SCHEMA = "doc_id long, item long, first_word long, end_word long, edits int"


def plain(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(None, _PUNCTUATION).split())


def grams(data: bytes) -> np.ndarray:
    """The hashed run of ``Q`` characters at every place."""
    n = len(data) - Q + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    first = np.ndarray((n,), "<u8", data, 0, (1,))
    last = np.ndarray((n,), "<u4", data, 8, (1,))
    return (first ^ (last * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)


def budget(length: int) -> int:
    """Edits allowed in a passage; few enough that some run of ``Q`` characters must survive."""
    return max(0, min(int(EDITS * length), (length - Q) // Q))


def align(text: np.ndarray, passage: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """Fewest edits that turn a part of ``text`` into ``passage``, and that part, within diagonals low to high.

    A cell holds edits and starting diagonal in one number, so the least is
    the best alignment and, among equals, the earliest.  Places outside the
    text match nothing: a character of the passage there is one left out.
    """
    edit, lanes = 1 << 32, np.arange(high - low + 1)
    near = np.zeros(len(passage) + high - low, np.uint8)
    a, b = max(low, 0), min(low + len(near), len(text))
    near[a - low:max(b, a) - low] = text[a:max(b, a)]
    costs = (np.lib.stride_tricks.sliding_window_view(near, len(lanes)) != passage[:, None]) * edit
    best, climb = lanes.copy(), lanes * edit
    for cost in costs:
        step = best + cost
        np.minimum(step[:-1], best[1:] + edit, out=step[:-1])
        step -= climb
        best = np.minimum.accumulate(step) + climb
    lane = int(np.argmin(best))
    edits, start = divmod(int(best[lane]), edit)
    return edits, max(low + start, 0), min(len(passage) + low + lane, len(text))


class Passages:
    """Benchmark passages, whole and in pieces, by their runs of characters."""

    def __init__(self, items: list[tuple[int, str | None]]):
        named = [(i, data) for i, text in items if (data := plain(text))]
        self.short: dict[bytes, list[int]] = {}
        for i, data in named:
            if len(data) < Q:
                self.short.setdefault(data, []).append(i)
        named = [(i, data) for i, data in named if len(data) >= Q]
        self.items = [i for i, _ in named]
        self.whole = [np.frombuffer(data, np.uint8) for _, data in named]
        # whole passages come first: where one is found, its pieces need no alignment
        parts = [(k, 0, len(data)) for k, (_, data) in enumerate(named)]
        parts += [(k, at, at + PIECE) for k, (_, data) in enumerate(named) if len(data) > PIECE
                  for at in [*range(0, len(data) - PIECE, PIECE // 2), len(data) - PIECE]]
        self.parts = parts
        self.edits = np.array([budget(b - a) for _, a, b in parts], np.int64)
        self.needed = np.array([b - a - Q + 1 - k * Q for (_, a, b), k in zip(parts, self.edits, strict=True)], np.int64)
        keys = [grams(named[k][1][a:b]) for k, a, b in parts]
        self.owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        self.place = np.concatenate([np.arange(len(k)) for k in keys]) if keys else np.zeros(0, np.int64)
        self.keys = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owner, self.place = self.keys[order], self.owner[order], self.place[order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - _TABLE_BITS)] = True

    def lines(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Item, first and end word, and no edits of every passage too short for a run that is a line of the text."""
        found, word = [], 0
        for line in (text or "").split("\n") if self.short else ():
            data = plain(line)
            end = word + len(data.split())
            found += [(i, word, end, 0) for i in self.short.get(data, ())]
            word = end
        return found

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """Text, item, first and end byte, and edits of every passage in normalised texts."""
        data = b"\n".join([*texts, b""])
        starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
        keys = grams(data)
        at = np.flatnonzero(self.seen[(keys >> np.uint64(64 - _TABLE_BITS)).view(np.int64)])
        low = np.searchsorted(self.keys, keys[at])
        real = self.keys[np.minimum(low, len(self.keys) - 1)] == keys[at] if len(self.keys) else np.zeros(0, bool)
        at, low = at[real], low[real]
        many = np.searchsorted(self.keys, keys[at], "right") - low
        if not len(at):
            return []
        hit = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        item, diagonal = self.owner[hit], np.repeat(at, many) - self.place[hit]
        # bands are twice as wide as the reach of the edits and overlap by half, so one holds the whole passage
        band = (diagonal + len(self.keys)) // (self.edits[item] + 1)
        size = len(data) + len(self.keys) + 2
        key, count = np.unique(item * size + band, return_counts=True)
        lower = np.r_[key[1:] == key[:-1] + 1, False] * np.r_[count[1:], 0]
        upper = np.r_[False, key[1:] == key[:-1] + 1] * np.r_[0, count[:-1]]
        dense = count + np.maximum(lower, upper) >= self.needed[key // size]
        found: dict[tuple[int, int], list[list[int]]] = {}
        for k in key[dense]:
            part, b = int(k // size), int(k % size)
            item, start, end = self.parts[part]
            reach = int(self.edits[part]) + 1
            first = b * reach - len(self.keys)
            middle = int(np.clip(first + (end - start) // 2, 0, starts[-1] - 1))
            doc = int(np.searchsorted(starts, middle, "right")) - 1
            spans = found.setdefault((doc, item), [])
            if any(a <= middle - starts[doc] < z and whole for a, z, *_, whole in spans):
                continue
            low, high = first - reach - int(starts[doc]), first + 2 * reach - int(starts[doc])
            edits, a, z = align(np.frombuffer(texts[doc], np.uint8), self.whole[item][start:end], low, high)
            if edits <= self.edits[part]:
                spans.append([a, z, start, end, low - start, high - start, edits, part < len(self.items)])
        return sorted((doc, self.items[item], *span) for (doc, item), spans in found.items()
                      for span in self.joined(texts[doc], item, spans))

    def joined(self, text: bytes, item: int, spans: list[list[int]]) -> set[tuple[int, int, int]]:
        """Start, end and edits of each quotation: pieces that overlap in the text on near diagonals are one."""
        quotations: list[list[int]] = []
        for span in sorted(spans):
            a, z, start, end, low, high, edits, _ = span
            for q in quotations:
                if a < q[1] and low <= q[5] and q[4] <= high:
                    if (start, end) != (q[2], q[3]):
                        q[6] = -1
                    q[1:6] = max(z, q[1]), min(start, q[2]), max(end, q[3]), min(low, q[4]), max(high, q[5])
                    q[6] = min(edits, q[6])
                    break
            else:
                quotations.append(span)
        out = set()
        for a, z, start, end, low, high, edits, _ in quotations:
            if edits < 0:
                edits, a, z = align(np.frombuffer(text, np.uint8), self.whole[item][start:end], low + start, high + start)
            out.add((a, z, edits))
        return out


def leaked_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """One row per passage (item_id, text) found in a document (doc_id, text), with its words and edits.

    Words are numbered from 0, ``end_word`` is exclusive.  Documents without a
    passage have no row; NULL and empty texts hold none.  Long passages are
    also found in part (see ``PIECE``); the row then tells which words quote
    it.  Passages of under ``Q`` characters are too short to tell a quotation
    from chance inside a sentence and count where they are a line of their
    own.  Repeated documents and those without an id have rows of their own;
    other columns are ignored.  Passages are
    sent to the tasks ``PASSAGE_BYTES`` at a time, with one pass over the
    documents for each such block.
    """
    total = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // PASSAGE_BYTES + 1
    texts = documents.select("doc_id", "text")
    found = None
    for block in range(blocks):
        part = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = [(r["item_id"], r["text"]) for r in part.select("item_id", "text").collect()]

        def search(batches: Iterable[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            known = Passages(items)
            for batch in slices(batches):
                docs = batch.column("doc_id").to_pylist()
                data = [plain(text) for text in batch.column("text").to_pylist()]
                rows = [(docs[d], i, data[d].count(b" ", 0, a + 1), data[d].count(b" ", 0, max(b - 1, 0)) + 1, e)
                        for d, i, a, b, e in known.search(data)]
                rows += [(doc, *line) for doc, text in zip(docs, batch.column("text").to_pylist(), strict=True)
                         for line in known.lines(text)]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int32() if k == 4 else pa.int64()) for k, c in enumerate(columns)],
                    [x.split()[0] for x in SCHEMA.split(", ")])

        rows = texts.mapInArrow(search, SCHEMA)
        found = rows if found is None else found.unionAll(rows)
    return found.withColumnRenamed("item", "item_id")


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in the documents."""
    return leaked_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                           spark.read.parquet(f"{folder}/benchmark.parquet"))
