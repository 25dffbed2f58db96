"""Texts in Arrow batches: bounded slices, and the words of every text as numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once: bounds what a task holds beside the batch it was given.
SLICE_BYTES = 3_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES,
           rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of up to ``rows`` whole rows with about ``limit`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part) | np.diff(np.arange(batch.num_rows) // rows)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words begin (one more entry than texts).

    Words are what ASCII white space (space, and tab to carriage return)
    separates; a NULL text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    owner = np.repeat(np.arange(len(texts)), counts)[filled]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(owner, minlength=len(texts)), out=starts[1:])
    return (flat if filled.all() else flat.filter(pa.array(filled))), starts


def numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for every value, equal for equal values, and the distinct values in that order."""
    coded = values.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's range."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def covered(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in at least one of the spans ``first`` to ``end`` (exclusive)."""
    edge = np.bincount(first, minlength=n + 1)[: n + 1] - np.bincount(end, minlength=n + 1)[: n + 1]
    return np.cumsum(edge)[:n] > 0
