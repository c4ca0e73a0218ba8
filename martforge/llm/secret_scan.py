"""Find and mask credentials in texts.

An Aho-Corasick automaton reads each text once for all keywords; the regular
expression of a kind is tried only where one of its keywords begins. Kinds that
embed a checksum count only if it holds. Long runs of hexadecimal digits have no
keyword and are searched for by themselves.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[int, int, int]

BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_holds(token: bytes) -> bool:
    """The last six characters are the CRC-32 of the part between prefix and checksum, in base 62."""
    body, last = token.partition(b"_")[2][:-6], token[-6:]
    value = 0
    for c in last:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body)


def base58_holds(key: bytes) -> bool:
    """The last four of 82 bytes begin the double SHA-256 of the others."""
    value = 0
    for c in key:
        value = value * 58 + BASE58.index(c)
    if value.bit_length() > 82 * 8:
        return False
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


#: Kinds in the order in which spans with the same start are listed: name, keywords in lower case,
#: expression that begins at a keyword, and what its match must fulfil.
KEYED_KINDS = (
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
     re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
     lambda m: len(m[1]) >= 6),
    ("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", (), re.compile(rb"[0-9a-f]{24,}"), None),
    ("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
     lambda m: crc_holds(m[0])),
    ("npm", ("npm_",), re.compile(rb"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda m: crc_holds(m[0])),
    ("wallet", ("xprv",), re.compile(rb"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![0-9A-Za-z])"), lambda m: base58_holds(m[0])),
)
NAMES = tuple(kind[0] for kind in KEYED_KINDS)
#: The first so many kinds need no checksum.
PLAIN_KINDS = 3
MASK = b"[redacted]"


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (_, keywords, _, _) in enumerate(KEYED_KINDS):
        for word in keywords:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find(text: bytes) -> list[Span]:
    """Secrets in UTF-8 text as (start, kind, end) in bytes, sorted; matches of one kind do not overlap."""
    near: dict[int, list[int]] = {}
    for last, (kind, length) in _automaton().iter(text.lower().decode("latin-1")):
        near.setdefault(kind, []).append(last - length + 1)
    spans = []
    for kind, (_, keywords, pattern, holds) in enumerate(KEYED_KINDS):
        if not keywords:
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
            continue
        free = 0
        for start in sorted(near.get(kind, ())):
            if start >= free and (m := pattern.match(text, start)):
                free = m.end()
                if holds(m):
                    spans.append((start, kind, free))
    return sorted(spans)


def to_characters(text: bytes, spans: list[Span]) -> list[Span]:
    """The same spans counted in code points."""
    at, last, place = {}, 0, 0
    for edge in sorted({x for start, _, end in spans for x in (start, end)}):
        place += len(text[last:edge].decode("utf-8", "replace"))
        at[edge] = place
        last = edge
    return [(at[start], kind, at[end]) for start, kind, end in spans]


def mask(text: bytes, spans: list[Span]) -> bytes:
    """The text with every stretch covered by spans replaced by one mask."""
    parts, last = [], 0
    for start, _, end in spans:
        if start >= last:
            parts += [text[last:start], MASK]
        last = max(last, end)
    return b"".join([*parts, text[last:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{NAMES[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """One row per document with its secrets.

    ``spans`` lists them as kind:start:end in code points; ``base_spans`` holds only
    the kinds without a checksum, whose counts follow in ``n_assign``, ``n_access``
    and ``n_hex``. Null and empty texts have none; repeated rows each get a row;
    columns other than ``doc_id`` and ``text`` are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                text = text or b""
                rows.append(to_characters(text, found) if (found := find(text)) else [])
            plain = [[s for s in spans if s[1] < PLAIN_KINDS] for spans in rows]
            counts = {f"n_{NAMES[k]}": pa.array([sum(s[1] == k for s in x) for x in plain], pa.int64()) for k in range(PLAIN_KINDS)}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], **counts, "base_spans": [_listed(x) for x in plain], "spans": [_listed(x) for x in rows]}
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def redact(docs: DataFrame) -> DataFrame:
    """The same rows with all secrets in ``text`` masked; ``n_chars``, where there is one, follows."""
    names = docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            changed = []
            for i, text in enumerate(texts):
                if text and (spans := find(text)):
                    texts[i] = mask(text, spans)
                    changed.append(i)
            if changed:
                columns = dict(zip(names, batch.columns, strict=True))
                columns["text"] = pa.array(texts, pa.binary()).cast(batch["text"].type)
                if "n_chars" in names:
                    sizes = columns["n_chars"].to_pylist()
                    for i in changed:
                        sizes[i] = len(texts[i].decode("utf-8", "replace"))
                    columns["n_chars"] = pa.array(sizes, columns["n_chars"].type)
                batch = pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
            yield batch

    return docs.mapInArrow(clean, docs.schema)
