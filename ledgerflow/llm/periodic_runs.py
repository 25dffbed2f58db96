"""Periodic runs: stretches of a text that say the same words over and over.

Every stretch of 16, 32, 64, ... words gets a number, equal for equal
stretches of one text: a dictionary of basic factors, each level built from
pairs of the one before.  Inside a run of period p, a stretch at least p long
comes back after exactly p words, and so does the one that starts a word
later.  Equal stretches that lie within twice their length thus form
progressions; each proposes a period, and its ends are those of the run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import covered, numbered, slices, words

MIN_LENGTH = 24     # words
MIN_REPEATS = 3     # how often a run says its period, at least
FIRST = 16          # shortest stretch looked for; every run of a period p has at least p + FIRST words

SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rows of (first word, length, period) of all runs, in order of first word and period.

    ``symbols`` are the words of several texts as numbers and ``starts`` where
    each text begins, with the end of the last.  A level looks at the
    stretches that occur twice in their text; the rest leave, since longer
    stretches there are unique too.
    """
    sizes = np.diff(starts)
    ends = np.repeat(starts[1:], sizes)
    live = np.arange(len(symbols))
    names = np.repeat(np.arange(len(sizes)), sizes) * (int(symbols.max(initial=0)) + 1) + symbols
    width, longest, found = 1, int(sizes.max(initial=0)), []
    while True:
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        # numbers stay below the count of words, so that a pair of them fits one key
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(np.r_[0, ~same])[:len(order)]
        here, again = live[order][:-1][same], live[order][1:][same]
        if width >= FIRST:
            near = again - here <= width
            found.append(_progressions(here[near], again[near] - here[near], width))
        twice = np.zeros(len(order), bool)
        twice[order[:-1][same]] = True
        twice[order[1:][same]] = True
        live, number = live[twice], number[twice]
        # this level had all periods up to its width; the next is for texts that can hold a longer one
        if not len(live) or (width >= FIRST and MIN_REPEATS * (width + 1) > longest):
            break
        follows = np.searchsorted(live, live + width)
        whole = (live + 2 * width <= ends[live]) & (follows < len(live))
        whole[whole] = live[follows[whole]] == live[whole] + width
        names = number[whole] * (len(order) + 1) + number[follows[whole]]
        live = live[whole]
        width *= 2
    runs = np.unique(np.concatenate([*found, np.zeros((0, 3), np.int64)]), axis=0)
    return runs[runs[:, 1] >= np.maximum(MIN_LENGTH, MIN_REPEATS * runs[:, 2])]


def _progressions(here: np.ndarray, period: np.ndarray, width: int) -> np.ndarray:
    """Runs from the places where a stretch of ``width`` words comes back after ``period`` words."""
    order = np.argsort(here)
    here, period = here[order], period[order]
    if not len(here):
        return np.zeros((0, 3), np.int64)
    first = np.flatnonzero(np.r_[True, (np.diff(here) != 1) | (np.diff(period) != 0)])
    last = np.r_[first[1:], len(here)] - 1
    return np.column_stack([here[first], here[last] - here[first] + width + period[first], period[first]])


def _judge(part: pa.RecordBatch) -> pa.RecordBatch:
    tokens, starts = words(part.column("text"))
    runs = find_runs(numbered(tokens)[0], starts)
    kept = ~covered(runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1], len(tokens))
    left = np.r_[0, np.cumsum(kept)][starts]
    said = pa.ListArray.from_arrays(pa.array(left, pa.int32()), tokens.filter(pa.array(kept)).cast(pa.string()))
    cuts = np.searchsorted(runs[:, 0], starts)
    first = runs[:, 0] - np.repeat(starts[:-1], np.diff(cuts))
    found = pa.StructArray.from_arrays([pa.array(first), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUNS.value_type))
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found), pc.binary_join(said, " ")],
        ["doc_id", "runs", "collapsed"])


def periodic_runs(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): its ``runs``, and the text ``collapsed`` to one turn of each.

    A run is a stretch of ``MIN_LENGTH`` or more words that says its shortest
    period ``MIN_REPEATS`` times or more and cannot be made longer; ``start``
    counts words from 0.  Runs may overlap.  A word is left out if it stands
    in a run after that run's first period; the others are joined by one
    blank.  NULL, empty and blank texts have no runs and collapse to an empty
    text.  Repeated rows and rows without an id are treated one by one; other
    columns are ignored.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield _judge(part)

    return documents.select("doc_id", "text").mapInArrow(judge, SCHEMA)


def run_figures(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the one said most often (the first of equals), and digests of both results."""
    oftener = F.expr("""aggregate(runs, CAST(NULL AS struct<start:long,length:long,period:long>), (best, r) ->
                        IF(best IS NULL OR r.length * best.period > best.length * r.period, r, best))""")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return periodic_runs(documents).withColumn("most", oftener).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
