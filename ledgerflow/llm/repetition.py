"""Quality rule: texts that repeat themselves.

The words of a text are sorted into a suffix array.  Neighbours in that array
share the longest prefixes, and every interval of neighbours with a common
prefix is a maximal repeated run of words.  The rule limits which part of a
text such runs cover and how long the longest may be.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.texts import covered, numbered, slices, sums, words

MIN_WORDS = 10          # fewer words are not judged
WINDOW = 5              # words of a window for the share of repeated windows
MAX_WINDOW_PERCENT = 20
MIN_REPEAT = 10         # words from which a repeated run counts as copied rather than as a turn of phrase
# Both limits are stricter than the one on windows.  A tenth of the characters in repeated runs of ten words is the
# limit of Rae et al. (2021, "Scaling Language Models").  50 words are several sentences on end, which a writer does
# not say twice; they are too small a part of a long text for any share to show.
MAX_REPEAT_SHARE = 0.1  # of the text's characters
MAX_REPEAT = 50         # words
PAIRS = 500_000         # neighbours whose common prefix is looked for at once

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, repeat_share double, longest_repeat long")


class Runs:
    """Tells whether runs of symbols are equal by their fingerprints, which takes room for four numbers a symbol.

    A fingerprint is the run read as a number, modulo two primes of 31 bits.
    """

    PRIMES = ((2147483647, 1103515245), (2147483629, 69069069))

    def __init__(self, symbols: np.ndarray):
        self.kept = []
        for prime, base in self.PRIMES:
            powers, step = np.ones(1, np.int64), base
            while len(powers) <= len(symbols):
                powers, step = np.r_[powers, powers * step % prime], step * step % prime
            powers = powers[:len(symbols) + 1]
            total = np.cumsum((symbols.astype(np.int64) + 1) * powers[:-1] % prime) % prime
            self.kept.append((prime, powers.astype(np.uint32), np.r_[0, total].astype(np.uint32)))

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the runs of ``length`` from ``a`` and from ``b`` on are equal; places are in no order."""
        a, b = np.minimum(a, b), np.maximum(a, b)
        same = np.ones(len(a), bool)
        for prime, powers, total in self.kept:
            x, y = (total[at + length].astype(np.int64) - total[at] for at in (a, b))
            same &= (x % prime * powers[b - a] - y) % prime == 0
        return same


def longest_repeats(symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every place, how many symbols from there on also stand elsewhere in the same text.

    Suffixes are ranked by their first 1, 2, 4, ... symbols; one whose rank is
    its own is settled and leaves.  The common prefix of suffixes that are
    neighbours in the final order is then found by halving steps.  Only the
    deepest interval around a suffix is needed: its run covers those of all
    wider ones.  Memory grows with the number of symbols alone, however much
    of a text repeats.
    """
    n = len(symbols)
    repeat = np.zeros(n, np.int64)
    if not n:
        return repeat
    key = owner.astype(np.int64) * (int(symbols.max()) + 1) + symbols
    rank, live, width = np.full(n, -1, np.int64), np.arange(n), 1
    order = np.argsort(key, kind="stable")
    while True:
        ordered = key[order]
        fresh = np.r_[True, ordered[1:] != ordered[:-1]]
        head = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        alone = fresh & np.r_[fresh[1:], True]
        if width == 1:
            rank[live[order]] = head
        else:
            # a group keeps its first place; members move behind it by their order within the group
            groups = rank[live[order]]
            start = np.r_[True, groups[1:] != groups[:-1]]
            first = np.maximum.accumulate(np.where(start, np.arange(len(order)), 0))
            rank[live[order]] = groups + head - first
        live = live[order][~alone]
        if not len(live):
            break
        # the text's end sorts before all symbols; suffixes there differ in length, so they part
        after = live + width
        inside = (after < n) & (owner[np.minimum(after, n - 1)] == owner[live])
        following = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[live] * (n + 1) + following
        order = np.argsort(key, kind="stable")
        width *= 2
    place = np.empty(n, np.int64)
    place[rank] = np.arange(n)
    del rank, key, order, ordered, fresh, head, alone
    ends, runs = np.searchsorted(owner, owner, "right"), Runs(symbols)
    shared = (symbols[place[1:]] == symbols[place[:-1]]) & (owner[place[1:]] == owner[place[:-1]])
    at = np.flatnonzero(shared)
    for some in np.array_split(at, len(at) // PAIRS + 1):
        a, b = place[some], place[some + 1]
        longest, common, step = np.minimum(ends[a] - a, ends[b] - b), np.zeros(len(some), np.int64), width
        while step := step // 2:
            fits = np.flatnonzero(common + step <= longest)
            common[fits[runs.equal(a[fits] + common[fits], b[fits] + common[fits], step)]] += step
        np.maximum.at(repeat, a, common)
        np.maximum.at(repeat, b, common)
    return repeat


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rule's figures and verdict for every text of a batch."""
    texts = pc.fill_null(batch.column("text"), "")
    tokens, starts = words(texts)
    n_words = np.diff(starts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    symbols, _ = numbered(tokens)
    lengths = pc.utf8_length(tokens).to_numpy(zero_copy_only=False).astype(np.int64)
    repeat = longest_repeats(symbols, owner)
    at = np.flatnonzero(repeat >= WINDOW)
    in_window = covered(at, at + WINDOW, len(symbols))
    at = np.flatnonzero(repeat >= MIN_REPEAT)
    in_repeat = covered(at, at + repeat[at], len(symbols))
    chars, repeated = sums(lengths, starts), sums(in_window, starts)
    share = sums(np.where(in_repeat, lengths, 0), starts) / np.maximum(chars, 1)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, repeat)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_WINDOW_PERCENT * n_words)
    kept = ~failed & (share <= MAX_REPEAT_SHARE) & (longest <= MAX_REPEAT)
    marks = pc.count_substring_regex(texts, r"[#*$%&|<>]")
    lines = pa.array([_repeated_lines(t) for t in texts.to_pylist()], pa.int64())
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(n_words), pa.array(chars), marks.cast(pa.int64()), lines, pa.array(repeated),
         pa.array(failed), pa.array(kept), pa.array(share), pa.array(longest)],
        [x.split()[0] for x in SCHEMA.split(", ")])


def _judge_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        yield judge(part)


def repetition_verdicts(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) with the rule's figures and whether it is kept.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words and those in which
    windows of ``WINDOW`` words found twice cover over ``MAX_WINDOW_PERCENT``
    percent of the words.  Of the rest, ``kept`` are those in which runs of
    ``MIN_REPEAT`` or more repeated words cover at most ``MAX_REPEAT_SHARE`` of
    the characters and are at most ``MAX_REPEAT`` words long.  NULL and empty
    texts have no words and fail; repeated rows are judged one by one; other
    columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_judge_all, SCHEMA)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
