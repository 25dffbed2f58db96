"""Secrets in texts: keywords first, then exact patterns where a keyword stands.

One Aho-Corasick pass finds every keyword of every kind.  The kind's regular
expression is then tried only at those places, and tokens that carry a
checksum are reported only if it is right.  Runs of hex digits have no keyword;
texts that hold one are picked out by one linear scan of the batch.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.texts import slices

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _crc_ends(token: bytes) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the thirty before them."""
    body, check = token[-36:-6], token[-6:]
    value, digits = zlib.crc32(body), bytearray()
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(BASE62[digit])
    return bytes(digits[::-1]) == check


# Kind, keywords in lower case, pattern at the keyword, test of a match.  Matches that fail still use up their text.
KINDS: tuple[tuple[str, tuple[str, ...], re.Pattern[bytes], Callable[[re.Match[bytes]], bool]], ...] = (
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
     re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I),
     lambda m: len(m[2]) >= 12),
    ("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    ("hex", (), re.compile(rb"[0-9a-f]{16,}"), lambda m: True),
    # access tokens of code and package hosts, which end in a checksum
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
     lambda m: _crc_ends(m[0])),
    ("npm", ("npm_",), re.compile(rb"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: _crc_ends(m[0])),
)
BASE = ("assign", "access", "hex")
HEX_RUN = "[0-9a-f]{16}"

SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, (_, keywords, _, _) in enumerate(KINDS):
        for word in keywords:
            found.add_word(word, (k, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str, keywords: ahocorasick.Automaton, has_hex: bool) -> list[tuple[int, int, int]]:
    """Start, kind number and end (code points, end exclusive) of every secret, by start, then kind."""
    data = text.encode("utf-8", "surrogatepass")
    # one character per byte, so that places in the lower-case copy are places in the data
    hits = sorted((end + 1 - size, k) for end, (k, size) in keywords.iter(data.lower().decode("latin-1")))
    used, found = [0] * len(KINDS), []
    for start, k in hits:
        if start >= used[k] and (m := KINDS[k][2].match(data, start)):
            used[k] = m.end()
            if KINDS[k][3](m):
                found.append((start, k, m.end()))
    if has_hex:
        k = BASE.index("hex")
        found += [(m.start(), k, m.end()) for m in KINDS[k][2].finditer(data)]
    found.sort()
    if found and len(data) != len(text):
        chars = {0: 0}
        last = 0
        for at in sorted({x for start, _, end in found for x in (start, end)} - {0}):
            chars[at] = chars[last] + len(data[last:at].decode("utf-8", "surrogatepass"))
            last = at
        found = [(chars[start], k, chars[end]) for start, k, end in found]
    return found


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keywords = _keywords()
    for part in slices(batches):
        texts = pc.fill_null(part.column("text"), "")
        hexed = pc.match_substring_regex(texts, HEX_RUN).to_pylist()
        spans = [[{"kind": KINDS[k][0], "start": a, "end": b} for a, k, b in find_secrets(t, keywords, h)]
                 for t, h in zip(texts.to_pylist(), hexed, strict=True)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])


def secret_spans(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) with the secrets found in it, by start, then kind.

    A NULL or empty text has none; repeated rows are scanned one by one; texts
    are scanned whole, however long; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_scan, SCHEMA)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(5)]
        for spans in batch.column("spans").to_pylist():
            said = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans]
            for column, kind in zip(columns, BASE, strict=False):
                column.append(sum(k == kind for k, _ in said))
            columns[3].append(hashlib.sha256(",".join(x for k, x in said if k in BASE).encode()).hexdigest())
            columns[4].append(",".join(x for _, x in said))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in columns[:3]],
             *[pa.array(c, pa.string()) for c in columns[3:]]],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind in every document, a digest of where they stand, and their spans."""
    return secret_spans(spark.read.parquet(f"{folder}/documents.parquet")).mapInArrow(
        _digest, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
