"""Exact Jaccard join of documents by their word shingles.

Two sets that differ in at most k elements, cut into more than k segments by a hash
of the elements, agree on a whole segment. Documents are therefore indexed by the
contents of their segments, and only documents that share a signature are compared.
How a set is cut depends on its size band, chosen so that signatures are few and
still hold several shingles each:

* up to 8 shingles: the whole set, and the set without any one of its elements;
* up to 64: every shingle is a segment, and subsets of three or four among the first
  segments are indexed (so many of the first ones must agree);
* beyond: more segments than elements may differ, so that many must agree. Empty ones
  aren't indexed; a set with so many of them that no other need agree is cut anew.

Equal sets count as one throughout. First each set is compared with one leader, the
most connected set of a signature, which settles most of a large group at a cost in
proportion to its size. Then it is compared with the most similar set outside its
component, and last with all sets that share a signature but no component. Pairs are
ruled out early only by a bound that no linked pair can exceed (see :func:`sketch`).
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from martforge.llm.scratch import shuffles_freed
from martforge.llm.textblocks import LOWER, blocks, gram_hashes, mix, prefix_hashes, span_hashes
from martforge.session import checkpoint_root

SHINGLE_WORDS = 5
#: Similarity from which documents are linked, in percent.
MIN_PERCENT = 80
#: Smallest set sizes of the first bands; each band after them begins at twice the size of the one before.
BANDS = (1, 5, 9, 31, 65)
#: Pairs compared exactly in one cell, about, and shingles of the sets held for it.
CELL_PAIRS = 20_000
HELD_SHINGLES = 2_000_000
#: Up to so many ids are sent to all tasks to pick documents; more are joined.
SENT_IDS = 2_000_000
#: Up to so many sets in components have their names sent to all tasks, so that nothing is shuffled to look names up.
SENT_NAMES = 250_000
#: Links for each task that looks for components, about.
TASK_LINKS = 10_000
#: Share of a set's segments in which a linked one may differ, and segments beyond that share.
FILLED, SPARE = 0.7, 5
#: 64-bit words of a sketch, and sets of one signature that are compared with each other in one task.
SKETCH_WORDS = 16
BLOCK_SETS = 4000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a text of fewer words is one shingle."""
    for block in blocks(texts):
        data = LOWER[block.data]
        starts, ends, counts = block.words(data)
        words = span_hashes(prefix_hashes(data), starts, ends)
        grams, _ = gram_hashes(words, counts, SHINGLE_WORDS)
        at = word = 0
        for n in counts.tolist():
            size = max(0, n - SHINGLE_WORDS + 1)
            if size:
                yield np.unique(grams[at : at + size])
            else:
                whole = np.array([n], dtype=np.uint64)
                for w in words[word : word + n]:
                    whole = mix(whole * np.uint64(31) + w)
                yield whole[: min(n, 1)]
            at += size
            word += n


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id that equal sets share, as a signed number."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles)))[0].astype(np.int64))


def _band(size: int) -> int:
    """The band of sets with ``size`` shingles."""
    times = size // BANDS[-1]
    return len(BANDS) - 2 + times.bit_length() if times else bisect_right(BANDS, size) - 1


def _differing(size: int, last: int) -> int:
    """Elements in which a set of ``size`` and a linked one, at least as large but not above ``last``, differ at most."""
    return (size + min(last, size * 100 // MIN_PERCENT)) * (100 - MIN_PERCENT) // (100 + MIN_PERCENT)


@lru_cache(maxsize=100_000)
def _cut(band: int, size: int) -> tuple[int, int, int]:
    """How a set of ``size`` is cut in a band beyond 64 shingles.

    Returns the segments of the band, how many of them the set is indexed by, and by
    how many its smallest partner is.
    """
    last = BANDS[-1] * 2 ** (band - len(BANDS) + 2) - 1
    used = [math.ceil((_differing(n, last) + SPARE) / FILLED) for n in (last, min(size, last), -(-size * MIN_PERCENT // 100))]
    return used[0], used[1], used[2]


def _segments(shingles: np.ndarray, band: int, salt: np.ndarray) -> np.ndarray:
    """Sums over the filled segments of a set.

    Linked sets differ in less than ``FILLED`` of the segments that both use, less
    ``SPARE``. If they agree on empty segments only, both have more empty ones than
    the rest holds. Both are then cut once more in another way, until that can't be.
    """
    segments, used, fewest = _cut(band, len(shingles))
    found = []
    while True:
        place = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        inside = place < used
        edge = np.flatnonzero(np.diff(place[inside], prepend=np.uint64(segments + 1)))
        if len(edge):
            found.append(np.add.reduceat(mix(shingles ^ salt)[inside], edge) + place[edge])
        empty = np.ones(used, dtype=np.int64)
        empty[place[edge]] = 0
        if (np.cumsum(empty)[fewest - 1 :] < (1 - FILLED) * np.arange(fewest, used + 1) + SPARE - 1).all():
            return np.concatenate(found)
        salt = mix(salt + np.uint64(1))
        shingles = np.sort(mix(shingles ^ salt))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a sorted set; sets that reach the similarity share one (or are equal)."""
    n = len(shingles)
    found = []
    for band in range(max(1, _band(n)), _band(n * 100 // MIN_PERCENT) + 1):
        salt = mix(np.array([band], dtype=np.uint64))
        spread = mix(shingles ^ salt)
        if band == 1:
            total = spread.sum(dtype=np.uint64)
            sums = np.concatenate([[total], total - spread])
        elif band <= 3:
            together = 4 if band == 2 else 3
            part = np.sort(spread)[: n - -(-n * MIN_PERCENT // 100) + together]
            chosen = np.array(list(combinations(range(len(part)), together)), dtype=np.int64).reshape(-1, together)
            sums = part[chosen].sum(axis=1, dtype=np.uint64)
        else:
            sums = _segments(shingles, band, salt)
        found.append(mix(sums ^ salt))
    return np.concatenate(found) if found else shingles[:0]


def _described(docs: DataFrame) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch["text"])]
            sizes, ids = zip(*sets, strict=True) if sets else ((), ())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "set": pa.array(ids, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, n_shingles long, set long")


def _indexed(docs: DataFrame) -> DataFrame:
    """A row for each signature of each set; copies that one task meets again are skipped."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found, owners, size = [], [], 0
            for shingles in shingle_sets(batch["text"]):
                if len(shingles) and (own := set_id(shingles)) not in seen:
                    if len(seen) > 500_000:
                        seen.clear()
                    seen.add(own)
                    found.append(signatures(shingles))
                    owners.append(own)
                    size += len(found[-1])
                if size > 200_000:
                    yield _pairs(found, owners)
                    found, owners, size = [], [], 0
            if size:
                yield _pairs(found, owners)

    return docs.select("text").mapInArrow(index, "signature long, set long")


def _pairs(found: list[np.ndarray], owners: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "signature": np.concatenate(found).view(np.int64),
        "set": np.repeat(np.array(owners, dtype=np.int64), [len(f) for f in found]),
    })


def _shared(index: DataFrame) -> DataFrame:
    """The rows whose signature several sets have.

    Reads sorted rows as a stream, holding one row between batches.
    """

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = own = np.zeros(0, dtype=np.int64)
        inside = False  # the row held back has the signature of the one before it
        for batch in batches:
            key = np.concatenate([key[-1:], batch["signature"].to_numpy()])
            own = np.concatenate([own[-1:], batch["set"].to_numpy()])
            if not len(key):
                continue
            new = np.ones(len(key), dtype=bool)
            new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
            key, own = key[new], own[new]
            again = key[1:] == key[:-1]
            kept = np.concatenate([[inside], again])
            inside = bool(kept[-1])
            kept[:-1] |= again
            yield pa.RecordBatch.from_pydict({"signature": key[:-1][kept[:-1]], "set": own[:-1][kept[:-1]]})
        if inside:
            yield pa.RecordBatch.from_pydict({"signature": key[-1:], "set": own[-1:]})

    return index.repartition("signature").sortWithinPartitions("signature", "set").mapInArrow(pick, "signature long, set long")


def sketch(shingles: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """The size of a set, then one bit for each of its parts: whether the part holds an odd number of shingles.

    An element that only one of two sets has changes one bit, so sets differ in at
    least as many elements as their sketches do in bits.
    """
    odd = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.concatenate([[len(shingles)], np.packbits(odd.astype(np.uint8)).view(np.int64)])


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of two bits or more for each shingle, so that it tells large sets apart, too."""
    return sketch(shingles, max(SKETCH_WORDS, 1 << (len(shingles) // 32).bit_length()))


def may_link(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the fine sketches of two sets allow a link; the longer one is folded to the length of the other."""
    both, (a, b) = a[0] + b[0], sorted((a[1:], b[1:]), key=len)
    while len(b) > len(a):
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    apart = int(np.bitwise_count((a ^ b).view(np.uint64)).sum(dtype=np.int64))
    return bool((100 - MIN_PERCENT) * both >= (100 + MIN_PERCENT) * apart)


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The largest similarity that rows of sketches allow; -1 if it is below the limit."""
    both = a[:, 0] + b[:, 0]
    apart = np.bitwise_count((a[:, 1:] ^ b[:, 1:]).view(np.uint64)).sum(axis=1, dtype=np.int64)
    return np.where((100 - MIN_PERCENT) * both >= (100 + MIN_PERCENT) * apart, (both - apart) / (both + apart), -1.0)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs that may be linked by their fine sketches, which are far smaller than the sets."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = ([np.frombuffer(s.as_py(), dtype=np.int64) for s in batch[c]] for c in ("own", "other"))
            yield batch.select(["leader", "set"]).filter(pa.array(map(may_link, own, other), pa.bool_()))

    fine = sketches.select("set", "fine")
    known = pairs.join(fine.toDF("set", "own"), "set").join(fine.toDF("leader", "other"), "leader")
    return known.select("leader", "set", "own", "other").mapInArrow(check, "leader long, set long")


def _leader_pairs(rows: DataFrame) -> DataFrame:
    """Each set with the leader of most of its signatures, as ``leader`` and ``set``.

    A signature is led by the set that meets most others, counted over all its
    signatures: among edited copies of one text that is mostly the text itself.
    """
    sizes = rows.groupBy("signature").agg(F.count("*").alias("sets"))
    met = rows.join(sizes, "signature").groupBy("set").agg(F.sum("sets").alias("met"))
    leaders = rows.join(met, "set").groupBy("signature").agg(F.max_by("set", F.struct("met", "set")).alias("leader"))
    led = rows.join(leaders, "signature").where("leader <> set").groupBy("set", "leader").count()
    return led.groupBy("set").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader")).select("leader", "set")


def _near_pairs(rows: DataFrame, sketches: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of sets with a common signature, different names and similar sketches.

    ``rows`` have ``signature``, ``set`` and ``name``. With ``nearest``,
    each set is paired with the most similar one only. The sets of a frequent
    signature are split into blocks that meet in pairs, each in its own cell.
    """
    sizes = rows.groupBy("signature").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    cells = (
        rows.join(sizes, "signature")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("signature", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "set", "name")
        .join(sketches.select("set", "sketch"), "set")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            now = [batch[c].to_numpy() for c in ("cell", "set", "name")]
            now.append(batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_WORDS + 1))
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            if len(now[0]):
                cut = int(np.searchsorted(now[0], now[0][-1]))
                held = [x[cut:] for x in now]
                yield from pairs(*(x[:cut] for x in now))
        if held is not None:
            yield from pairs(*held)

    def pairs(cell: np.ndarray, sets: np.ndarray, names: np.ndarray, sketches: np.ndarray) -> Iterator[pa.RecordBatch]:
        left, step = np.arange(len(cell)), 0
        best, partner = np.full(len(cell), -1.0), np.zeros(len(cell), dtype=np.int64)
        found: list[np.ndarray] = []
        while len(left):
            step += 1
            left = left[left + step < len(cell)]
            left = left[cell[left] == cell[left + step]]
            far = left[names[left] != names[left + step]]
            for start in range(0, len(far), 20_000):
                a = far[start : start + 20_000]
                like = _likeness(sketches[a], sketches[a + step])
                a, like = a[like >= 0], like[like >= 0]
                for x, y in ((a, a + step), (a + step, a)) if nearest else ():
                    better = like > best[x]
                    best[x[better]], partner[x[better]] = like[better], sets[y[better]]
                if len(a) and not nearest:
                    found.append(np.stack([np.minimum(sets[a], sets[a + step]), np.maximum(sets[a], sets[a + step])]))
            if sum(f.shape[1] for f in found) > 500_000:
                found = [np.unique(np.concatenate(found, axis=1), axis=1)]
                if found[0].shape[1] > 250_000:
                    yield _rows(*found.pop(), None)
        if found:
            yield _rows(*np.unique(np.concatenate(found, axis=1), axis=1), None)
        if nearest and (best >= 0).any():
            yield _rows(partner[best >= 0], sets[best >= 0], best[best >= 0])

    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "leader long, set long, like double")
    if nearest:
        return found.groupBy("set").agg(F.max_by("leader", F.struct("like", "leader")).alias("leader")).select("leader", "set")
    return found.select("leader", "set").distinct()


def _rows(leader: np.ndarray, own: np.ndarray, like: np.ndarray | None) -> pa.RecordBatch:
    like = pa.nulls(len(own), pa.float64()) if like is None else like
    return pa.RecordBatch.from_pydict({"leader": leader, "set": own, "like": like})


def _contents(docs: DataFrame, described: DataFrame, wanted: DataFrame, whole: bool) -> DataFrame:
    """The shingles of the ``wanted`` sets, or else their two sketches, read from one document of each."""
    key = F.xxhash64("doc_id").alias("key")
    chosen = described.join(wanted, "set").groupBy("set").agg(F.min(key).alias("key")).select("key").distinct().checkpoint()
    rows = docs.select(key, "text")
    few = None
    if chosen.count() <= SENT_IDS:
        few = docs.sparkSession.sparkContext.broadcast(np.sort(chosen.toArrow()["key"].to_numpy()))
    else:
        rows = rows.join(chosen, "key")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if few is not None:
                batch = batch.filter(pa.array(np.isin(batch["key"].to_numpy(), few.value)))
            for start in range(0, batch.num_rows, 500):
                sets = [s for s in shingle_sets(batch["text"].slice(start, 500)) if len(s)]
                names = {"set": pa.array(map(set_id, sets), pa.int64())}
                if whole:
                    yield pa.RecordBatch.from_pydict({**names, "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})
                else:
                    coarse, fine = pa.array(map(sketch, sets), pa.list_(pa.int64())), pa.array([fine_sketch(s).tobytes() for s in sets], pa.binary())
                    yield pa.RecordBatch.from_pydict({**names, "sketch": coarse, "fine": fine})

    return rows.mapInArrow(read, "set long, shingles binary" if whole else "set long, sketch array<long>, fine binary")


def _placed(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """A block for each set in ``pairs``; sets that are compared with the same ones mostly share it.

    Sets are grouped by the smallest one at most two steps away. A group has so many
    blocks that about ``CELL_PAIRS`` pairs fall to two blocks and one fits in memory.
    """
    both = pairs.select("leader", "set").union(pairs.select("set", "leader")).toDF("set", "other")
    near = both.groupBy("set").agg(F.least("set", F.min("other")).alias("near"))
    grouped = both.join(near.withColumnRenamed("set", "other"), "other").groupBy("set").agg(F.min("near").alias("group"), F.count("*").alias("pairs"))
    sized = grouped.join(sketches.select("set", F.col("sketch")[0].alias("size")), "set").checkpoint()
    blocks = F.ceil(F.greatest(F.sqrt(F.sum("pairs") / 2 / CELL_PAIRS), F.sum("size") / HELD_SHINGLES))
    counts = sized.groupBy("group").agg(blocks.alias("blocks"))
    return sized.join(counts, "group").select("set", F.xxhash64("group", F.pmod(F.xxhash64("set"), "blocks")).alias("block"))


def _compare(pairs: DataFrame, contents: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs of ``leader`` and ``set`` that reach the similarity.

    Pairs meet in cells, one for each two blocks of sets, so that the shingles of a set
    are sent once to a cell and not once for each pair. A task holds the leaders of a
    cell and reads the other sets one after the other.
    """
    placed = _placed(pairs, sketches)
    cells = (
        pairs.join(placed.toDF("leader", "row"), "leader")
        .join(placed.toDF("set", "column"), "set")
        .select(F.xxhash64("row", "column").alias("cell"), "leader", "set")
        .checkpoint()
    )
    leaders = cells.select("cell", F.col("leader").alias("set")).distinct().withColumn("leaders", F.lit(None).cast("array<long>"))
    partners = cells.groupBy("cell", "set").agg(F.collect_list("leader").alias("leaders"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, {}
        for batch in batches:
            found: list[tuple[int, int]] = []
            for now, name, others, raw in zip(*(batch[c] for c in ("cell", "set", "leaders", "shingles")), strict=True):
                if now != cell:
                    cell, held = now, {}
                own, name = np.frombuffer(raw.as_py(), dtype=np.uint64), name.as_py()
                if not others.is_valid:
                    held[name] = own
                    continue
                ids = others.as_py()
                sizes = np.array([len(held[i]) for i in ids])
                there = np.concatenate([held[i] for i in ids])
                same = own[np.minimum(np.searchsorted(own, there), len(own) - 1)] == there
                common = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
                linked = 100 * common >= MIN_PERCENT * (sizes + len(own) - common)
                found += [(ids[i], name) for i in np.flatnonzero(linked)]
            yield pa.RecordBatch.from_pydict({"leader": pa.array([f[0] for f in found], pa.int64()), "set": pa.array([f[1] for f in found], pa.int64())})

    return (
        leaders.unionByName(partners)
        .join(contents, "set")
        .repartition("cell")
        .sortWithinPartitions("cell", F.col("leaders").isNotNull())
        .select("cell", "set", "leaders", "shingles")
        .mapInArrow(check, "leader long, set long")
    )


def components(links: DataFrame) -> DataFrame:
    """The connected component of every set in ``links`` (``leader``, ``set``), named by its smallest member.

    Each round, sets take the smallest name around them and then the name that its
    bearer has taken, until nothing changes.
    """
    ways = (F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in product(("leader", "set"), repeat=2))
    edges = links.select(F.inline(F.array(*ways))).distinct().checkpoint()
    tasks = edges.count() // TASK_LINKS + 8
    edges = edges.coalesce(tasks)
    names = edges.groupBy("a").agg(F.min("b").alias("name")).coalesce(tasks).checkpoint()
    few = names.count() <= SENT_NAMES
    while True:
        after = _renamed(edges, F.broadcast(names) if few else names).coalesce(tasks).checkpoint()
        if after.where("old <> name").isEmpty():
            names = names.toDF("set", "component")
            return F.broadcast(names) if few else names
        names = after.select("a", "name")


def _renamed(edges: DataFrame, names: DataFrame) -> DataFrame:
    """One round of :func:`components`: the ``old`` and the new ``name`` of each set; ``edges`` also lead from each set to itself."""
    own = F.max(F.when(F.col("a") == F.col("b"), F.col("name"))).alias("old")
    around = edges.join(names.toDF("b", "name"), "b").groupBy("a").agg(own, F.min("name").alias("name"))
    return around.join(names.toDF("name", "next"), "name").select("a", "old", F.least("name", "next").alias("name"))


def _open(rows: DataFrame, names: DataFrame) -> DataFrame:
    """The rows of signatures whose sets still have different names; of signatures that the same sets share, one is enough."""
    named = rows.join(names, "set", "left").withColumn("name", F.coalesce("component", "set")).drop("component")
    members = F.struct(F.count("*"), F.bit_xor(F.xxhash64("set"))).alias("members")
    parted = named.groupBy("signature").agg(F.min("name").alias("low"), F.max("name").alias("high"), members).where("low <> high")
    return named.join(parted.groupBy("members").agg(F.min("signature").alias("signature")).select("signature"), "signature")


def _components_of(docs: DataFrame, described: DataFrame) -> DataFrame:
    """The component of every set that is linked with another one."""
    shared = _shared(_indexed(docs)).checkpoint()
    sketches = _contents(docs, described, shared.select("set").distinct(), whole=False).checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = _likely(pairs, sketches).checkpoint()
        wanted = pairs.select("set").union(pairs.select("leader")).distinct()
        return _compare(pairs, _contents(docs, described, wanted, whole=True), sketches).checkpoint()

    links = linked(_leader_pairs(shared))
    for nearest in (True, False):
        names = components(links)
        links = links.unionByName(linked(_near_pairs(_open(shared, names), sketches, nearest)))
    return components(links)


def link(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if at least 80 % of their shingles (five words each, A-Z in
    lower case) are common; ``component_id`` is the smallest ``doc_id`` that links
    lead to. A document without words, or with a null text, is linked with nothing.
    Repeated rows each get a row. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    with shuffles_freed(docs.sparkSession):
        described = _described(docs).checkpoint()
        names = _components_of(docs, described)

    classes = described.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first"))
    smallest = classes.join(names, "set").groupBy("component").agg(F.min("first").alias("component_id"))
    found = classes.join(names, "set", "left").join(smallest, "component", "left").select("set", F.coalesce("component_id", "first").alias("component_id"))
    return described.join(found, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the document with the smallest id stays.

    Documents without words stay. Of repeated rows with the same id and text one stays.
    """
    found = link(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").count().checkpoint()
    kept = docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_semi")
    return kept if found.where("count > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])
