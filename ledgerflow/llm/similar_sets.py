"""Exact similarity join of documents by their sets of word shingles.

Two documents link if the Jaccard similarity of their sets reaches a given
percentage.  Documents are compared in four steps:

1. A set that has a partner shares all but a few of its shingles.  Slices of
   documents exchange the shingles in the lowest quarter of the hash range
   (see ``substring_dedup``); sets with too many that nobody else has are done.
2. Of the others, the first shingles in hash order that somebody else has are
   indexed: sets that link have one of them in common.  An index list is sorted
   by set size, and blocks of it are skipped where size, the position of the
   shingle, or a 512-bit sketch of the set rules a link out.
3. Candidates are verified on the full sets.  Only sets with a candidate travel.
4. Sets related to each other need not be compared one by one.  In a list of
   ``LONG`` or more all are first compared with one leader only, the set with the fewest
   shingles of its own: among copies of a text that is the text itself.  Where
   copies seem too far from it, a few comparisons with others drawn at random
   tie them together.  Those that link share an answer, the group, and a second
   pass compares only sets of different groups, once for neighbouring shingles
   that both have.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components, merged_components
from ledgerflow.llm.substring_dedup import PART_BYTES, rolled
from ledgerflow.llm.texts import numbered, words
from ledgerflow.operators.joins import salted_join
from ledgerflow.session import run_folder, shuffles_freed

SHINGLE = 4      # words of a shingle, unless the caller says otherwise
PERCENT = 85     # similarity from which documents link, likewise
LONG = 3         # sets in an index list from which a leader is compared first
DRAWN = 6        # sets drawn at random with which those are also compared that seem too far from the leader
CLOSE = 2        # and those of the others, near the leader, with which each of them is compared
SAMPLED = 1 << 62  # shingles hashed below this, a quarter, are exchanged between slices

NONE = np.zeros(1, np.uint64)   # stands for no shingle

SETS = "doc_id long, n long, id long, lone long, places binary, shingles binary"
_DEALT = "bucket long, slice long, keys binary"
_ANSWER = "bucket long, slice long, shared binary"
_ENTRIES = "bucket long, shingle long, id long, n long, lone long, left long, before long, sketch binary"
_PAIRS = "a long, b long"


def shingle_sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The sorted, hashed shingles of every text; shorter texts are one shingle, those without words none."""
    tokens, starts = words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes, distinct = numbered(tokens)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False))[codes] if len(codes) else np.zeros(0, np.uint64)
    runs = rolled(hashes, shingle)
    return [np.unique(runs[a:b - shingle + 1]) if b - a >= shingle else rolled(hashes[a:b], int(b - a)) if b > a
            else hashes[:0] for a, b in zip(starts[:-1], starts[1:], strict=True)]


def _compressed(batches):
    """Texts as zstandard frames: half of what the shuffle's own compression leaves of them."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(
            [t.as_py() and pack(t.as_py()) for t in texts], pa.binary()))


def _sets_of(table: pa.Table, shingle: int) -> list[np.ndarray]:
    """The shingle sets of compressed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    texts = pa.array([t.as_py() and unpack(t.as_py()) for t in table.column("text")], pa.binary())
    return shingle_sets(texts.view(pa.string()), shingle)


def _stored(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of every shingle, enough to compare two sets."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _read(stored: bytes) -> np.ndarray:
    whole = np.zeros((len(stored) // 6, 8), np.uint8)
    whole[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _most_missing(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many of its n shingles a set's partner can lack."""
    return n * (100 - percent) // 100


def _least_common(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of n and m must share to link."""
    return -((n + m) * -percent // (100 + percent))


def _places(alone: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Where the shingles to index stand in a set of ``n``, given which of the first ones nobody else has.

    A partner lacks all of those, so it can lack that many fewer of the
    others; of these, one more is indexed than it can lack.
    """
    wanted = _most_missing(n, percent) - int(alone.sum()) + 1
    return np.r_[np.flatnonzero(~alone), np.arange(len(alone), min(n, len(alone) + wanted))][:wanted].astype(np.int32)


def _entries(table: pa.Table, buckets: int) -> pa.Table:
    """Index entries of the sets; ``left`` is how many shingles a partner can share from the entry's on.

    ``before`` is the shingle of the set that was indexed last.
    """
    out = []
    for number, n, lone, places, blob in zip(
            *(table.column(c).to_pylist() for c in ("id", "n", "lone", "places", "shingles")), strict=True):
        shingles = _read(blob)
        bits = np.bincount((shingles >> np.uint64(7)).astype(np.int64) & 511, minlength=512) & 1
        first = shingles[np.frombuffer(places, np.int32)]
        out.append((first, np.full(len(first), number), np.full(len(first), n), np.full(len(first), lone),
                    n - lone - np.arange(len(first)), np.r_[NONE, first[:-1]][:len(first)],
                    np.packbits(bits.astype(bool)).tobytes()))
    if not out:
        return pa.table({c.split()[0]: pa.array([], t) for c, t in zip(
            _ENTRIES.split(", "), [pa.int64()] * 7 + [pa.binary()], strict=True)})
    first, ids, sizes, lone, left, before = (np.concatenate([o[k] for o in out]) for k in range(6))
    sketches = pa.array([o[6] for o in out]).take(pa.array(np.repeat(np.arange(len(out)), [len(o[0]) for o in out])))
    return pa.table({"bucket": (first % np.uint64(buckets)).astype(np.int64), "shingle": first.view(np.int64),
                     "id": ids, "n": sizes, "lone": lone, "left": left, "before": before.view(np.int64),
                     "sketch": sketches})


def _shuffled(keys: np.ndarray) -> np.ndarray:
    """Numbers that are equal for equal keys and otherwise in no order."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _seem_apart(differing: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets of together ``sizes`` shingles seem too different to link, by the differing bits of their sketches."""
    bits = np.minimum(np.bitwise_count(differing).sum(axis=1, dtype=np.int64), 255)
    return -256 * np.log1p(-bits / 256) > 0.8 * sizes * (100 - percent) / (100 + percent)


def _candidates(table: pa.Table, leaders: bool, percent: int) -> pa.Table:
    """Pairs of a bucket's index lists that may link and are not yet in one group."""
    shingle, number, n, left, group = (table.column(c).to_numpy() for c in ("shingle", "id", "n", "left", "grp"))
    before = None if leaders else table.column("before").to_numpy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, 8)
    order = np.lexsort((number, n, shingle))
    order = order[np.r_[True, (shingle[order][1:] != shingle[order][:-1]) | (number[order][1:] != number[order][:-1])]]

    def lists(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.r_[True, shingle[order][1:] != shingle[order][:-1]])
        return starts, np.diff(np.r_[starts, len(order)])

    starts, many = lists(order)
    mixed = np.maximum.reduceat(group[order], starts) != np.minimum.reduceat(group[order], starts)
    order = order[np.repeat(mixed, many)]
    pairs = [np.zeros((0, 2), np.int64)]

    def compare(i: np.ndarray, j: np.ndarray) -> None:
        common = _least_common(n[i], n[j], percent)
        ok = (group[i] != group[j]) & (np.minimum(left[i], left[j]) >= common)
        i, j, common = i[ok], j[ok], common[ok]
        if not leaders:
            # if both have the same shingle indexed before this one, they have met in its list
            ok = (before[i] != before[j]) | (before[i] == 0)
            i, j, common = i[ok], j[ok], common[ok]
        apart = np.bitwise_count(sketch[i] ^ sketch[j]).sum(axis=1, dtype=np.int64)
        ok = apart <= n[i] + n[j] - 2 * common
        if ok.any():
            both = np.column_stack([number[i[ok]], number[j[ok]]])
            pairs.append(np.unique(np.sort(both, axis=1), axis=0))

    if not len(order):
        return pa.table({"a": pairs[0][:, 0], "b": pairs[0][:, 1]})
    starts, many = lists(order)
    if leaders:
        long = np.repeat(many >= LONG, many)
        own = table.column("lone").to_numpy()[order] * len(order) + np.argsort(np.argsort(number[order]))
        lead = order[own == np.repeat(np.minimum.reduceat(own, starts), many)]
        lead, drawn = np.repeat(lead, many)[long], order[long]
        compare(lead, drawn)
        apart = _seem_apart(sketch[lead] ^ sketch[drawn], n[lead] + n[drawn], percent)
        close, drawn = drawn[~apart], drawn[apart]
        chance = _shuffled(number[drawn] ^ shingle[drawn])
        # a set far from the leader is as far from others like it, but may link with some that are close
        first, end = (np.searchsorted(shingle[close], shingle[drawn], side) for side in ("left", "right"))
        some = end > first
        for step in range(CLOSE):
            turn = (_shuffled(chance + np.uint64(step)) >> np.uint64(32)).astype(np.int64)[some]
            compare(drawn[some], close[first[some] + turn % (end - first)[some]])
        drawn = drawn[np.lexsort((chance, shingle[drawn]))]
        for step in range(1, DRAWN + 1):
            beside = shingle[drawn[step:]] == shingle[drawn[:-step]]
            compare(drawn[step:][beside], drawn[:-step][beside])
        order = order[~long]
    here, step = np.arange(len(order)), 1
    while len(here):
        here = here[here + step < len(order)]
        i, j = order[here], order[here + step]
        # sizes rise along a list, so once one is too large the rest of the list is skipped
        near = (shingle[i] == shingle[j]) & (100 * n[i] >= percent * n[j])
        here = here[near]
        compare(i[near], j[near])
        step += 1
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _verify(batches, percent: int):
    for batch in batches:
        kept = []
        for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
            both = np.concatenate([_read(x), _read(y)])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            kept.append(100 * common >= percent * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _cuts(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of sorted sampled shingles: the buckets they fall into, where each begins (and the end), and 32 bits of each.

    Two different shingles of one bucket may agree in those; they then pass for shared, which costs
    a comparison but loses nothing.
    """
    width = SAMPLED // buckets + 1
    bucket = keys // np.uint64(width)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(keys) else np.zeros(0, np.int64)
    short = (keys - bucket * np.uint64(width)) >> np.uint64(max(width.bit_length() - 32, 0))
    return bucket[starts].astype(np.int64), np.r_[starts, len(keys)], short.astype(np.uint32)


def _meet(table: pa.Table) -> pa.Table:
    """For each slice one bit per shingle it sent: whether another slice sent it too."""
    blobs = table.column("keys").to_pylist()
    _, inverse, counts = np.unique(np.frombuffer(b"".join(blobs), np.uint32), return_inverse=True, return_counts=True)
    shared, ends = counts[inverse] > 1, np.cumsum([len(b) // 4 for b in blobs])
    bits = [np.packbits(shared[a:b]).tobytes() for a, b in zip(np.r_[0, ends[:-1]], ends, strict=True)]
    return table.select(["bucket", "slice"]).append_column("shared", pa.array(bits, pa.binary()))


def partnered_sets(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: set size ``n`` and, if it may have a partner, the set's ``id``.

    ``places`` and ``shingles`` are filled for one document per slice and set.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES + 2)
    slices = documents.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("slice")
                              ).mapInArrow(_compressed, "doc_id long, text binary, slice long").groupBy("slice")

    def sample(sets: list[np.ndarray]) -> list[np.ndarray]:
        return [s[:np.searchsorted(s, np.uint64(SAMPLED))] for s in sets]

    def deal(key: tuple, table: pa.Table) -> pa.Table:
        drawn = sample(_sets_of(table, shingle))
        buckets, cuts, short = _cuts(np.unique(np.concatenate(drawn)), parts)
        return pa.table({"bucket": buckets, "slice": np.full(len(buckets), key[0].as_py(), np.int64), "keys": pa.array(
            [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})

    def choose(table: pa.Table, answer: pa.Table) -> pa.Table:
        sets = _sets_of(table, shingle)
        drawn = sample(sets)
        flat = np.concatenate(drawn) if drawn else np.zeros(0, np.uint64)
        keys, inverse, counts = np.unique(flat, return_inverse=True, return_counts=True)
        sizes = np.diff(_cuts(keys, parts)[1])
        told = [np.unpackbits(np.frombuffer(bits, np.uint8), count=size)
                for bits, size in zip(answer.sort_by("bucket").column("shared").to_pylist(), sizes, strict=True)]
        alone = ((counts == 1) & (np.concatenate([*told, np.zeros(0, np.uint8)]) == 0))[inverse]
        ends = np.cumsum([len(d) for d in drawn])
        missing = np.r_[0, np.cumsum(alone)]
        rows, seen = [], set()
        for doc, s, d, end in zip(table.column("doc_id").to_pylist(), sets, drawn, ends, strict=True):
            lone = int(missing[end] - missing[end - len(d)])
            if not len(s) or lone > _most_missing(len(s), percent):
                rows.append((doc, len(s), None, lone, None, None))
                continue
            number = int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
            fresh = number not in seen
            rows.append((doc, len(s), number, lone, _places(alone[end - len(d):end], len(s), percent).tobytes() if fresh else None,
                         _stored(s) if fresh else None))
            seen.add(number)
        columns = list(zip(*rows, strict=True)) or [()] * 6
        return pa.table({"doc_id": pa.array(columns[0], pa.int64()), "n": pa.array(columns[1], pa.int64()),
                         "id": pa.array(columns[2], pa.int64()), "lone": pa.array(columns[3], pa.int64()),
                         "places": pa.array(columns[4], pa.binary()), "shingles": pa.array(columns[5], pa.binary())})

    shared = slices.applyInArrow(deal, _DEALT).groupBy("bucket").applyInArrow(_meet, _ANSWER)
    return slices.cogroup(shared.groupBy("slice")).applyInArrow(choose, SETS)


def similar_groups(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document (doc_id, text): ``n_shingles`` and ``component_id``.

    Documents link if their sets of runs of ``shingle`` words are ``percent``
    similar.
    The component is the smallest doc_id that links lead to, the document's
    own included.  Upper case A to Z counts as lower case; words are what
    ASCII white space separates.  NULL, empty and blank texts have no shingles
    and no links.  Equal texts and repeated rows link.  Other columns are
    ignored.
    """
    with shuffles_freed(documents.sparkSession):
        return _similar_groups(documents, shingle, percent)


def _similar_groups(documents: DataFrame, shingle: int, percent: int) -> DataFrame:
    spark = documents.sparkSession
    stored = run_folder(spark, "sets")
    partnered_sets(documents, shingle, percent).write.parquet(stored)
    sets = spark.read.schema(SETS).parquet(stored)
    full = sets.where("shingles is not null").select("id", "n", "lone", "places", "shingles")
    buckets = max(16, full.count() // 200)

    def entries(batches):
        for batch in batches:
            yield from _entries(pa.Table.from_batches([batch]), buckets).to_batches()

    def links(groups: DataFrame | None) -> DataFrame:
        index = full.mapInArrow(entries, _ENTRIES)
        grp = F.col("id") if groups is None else F.coalesce("label", "id")
        index = (index if groups is None else index.join(groups, "id", "left")).withColumn("grp", grp)
        first = groups is None
        index = index.drop("before" if first else "lone")
        found = run_folder(spark, "candidates")
        index.groupBy("bucket").applyInArrow(lambda t: _candidates(t, first, percent), _PAIRS).distinct().write.parquet(found)
        # read back, so that Spark knows their size when it plans the joins
        pairs = spark.read.schema(_PAIRS).parquet(found)
        paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        met = full.select("id", "shingles").join(paired, "id", "left_semi").dropDuplicates(["id"])
        x, y = met.toDF("a", "x"), met.toDF("b", "y")
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(
            lambda batches: _verify(batches, percent), _PAIRS).checkpoint()

    near = links(None)
    known = run_folder(spark, "groups")
    components(near).write.parquet(known)
    # read back too: labels of known size can travel to the index instead of the index to them
    first = spark.read.schema("id long, label long").parquet(known)
    groups = merged_components(first, links(first)).toDF("set", "label")
    mine = sets.select("doc_id", "n", "id")
    # equal texts share a set and similar ones a group; either may hold a large part of all documents
    linked = salted_join(mine.where("id is not null"), groups, "id", "set", "doc_id", "left").select(
        "doc_id", "n", F.coalesce("label", "id").alias("grp"))
    least = linked.groupBy(F.col("grp").alias("group")).agg(F.min("doc_id").alias("least"))
    named = salted_join(linked, least, "grp", "group", "doc_id", "left").select("doc_id", "n", "least")
    return named.unionAll(mine.where("id is null").select("doc_id", "n", F.lit(None).cast("long"))).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
