"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the text's word
shingles. Two fingerprints link when they differ in few bits. To find all such pairs without
comparing all, 46 of the bits are read as two words of 23 bits, and the code words of the
perfect binary code of length 23 and covering radius 3 serve as anchors: each word lies within
3 bits of exactly one anchor, its home. A fingerprint is sent to every anchor pair that lies
at most the link distance beyond that radius. Linked fingerprints therefore meet at the home
of either, where they are compared on all 64 bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connect, to_stars
from fundlake.session import checkpoint_dir

BITS = 23
GENERATOR = 0b110001110101
RADIUS = 3
PIECE = 1 << 18


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total, ones = 0, np.zeros(64, np.int64)
    while len(h := np.fromiter(map(xxhash.xxh64_intdigest, islice(parts, PIECE), repeat(42)), np.uint64)):
        total += len(h)
        ones += np.unpackbits(h.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """The SimHash of a text column over ``shingle``-word shingles, lower-cased in A-Z."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in texts.cast(pa.binary())], pa.int64())

    return of(text)


def remainder(x: int) -> int:
    """What is left of a polynomial over two elements after division by the code's generator."""
    for i in range(BITS - 1, 10, -1):
        if x >> i & 1:
            x ^= GENERATOR << (i - 11)
    return x


@lru_cache(1)
def remainders() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each half (12 low, 11 high bits) of a 23-bit word."""
    return np.array([remainder(x) for x in range(1 << 12)]), np.array([remainder(x << 12) for x in range(1 << 11)])


@lru_cache(4)
def patterns(beyond: int) -> list[np.ndarray]:
    """For 0 to ``beyond`` bits past the covering radius: by remainder, the bit changes that lead
    to an anchor so far away, filled up with -1."""
    found: list[list[list[int]]] = [[[] for _ in range(1 << 11)] for _ in range(beyond + 1)]
    bits = [remainder(1 << i) for i in range(BITS)]
    for weight in range(RADIUS + beyond + 1):
        for places in combinations(range(BITS), weight):
            r = e = 0
            for p in places:
                r, e = r ^ bits[p], e | 1 << p
            found[max(0, weight - RADIUS)][r].append(e)
    return [np.array([x + [-1] * (max(map(len, f)) - len(x)) for x in f]) for f in found]


def remainder_of(words: np.ndarray) -> np.ndarray:
    low, high = remainders()
    return low[words & 0xFFF] ^ high[words >> 12]


def home_anchor(prints: np.ndarray) -> np.ndarray:
    """The anchor pair nearest to each fingerprint."""
    nearest = patterns(0)[0][:, 0]
    left, right = prints & (1 << BITS) - 1, prints >> BITS & (1 << BITS) - 1
    return (left ^ nearest[remainder_of(left)]) | (right ^ nearest[remainder_of(right)]) << BITS


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """All (anchor, fingerprint) with anchors at most ``distance`` beyond the covering radius."""
    tables = patterns(distance)
    left, right = prints & (1 << BITS) - 1, prints >> BITS & (1 << BITS) - 1
    at_left, at_right = remainder_of(left), remainder_of(right)
    keys, values = [], []
    for i in range(distance + 1):
        for j in range(distance + 1 - i):
            a, b = tables[i][at_left][:, :, None], tables[j][at_right][:, None, :]
            ok = (a >= 0) & (b >= 0)
            key = (left[:, None, None] ^ a) | (right[:, None, None] ^ b) << BITS
            keys.append(key[ok])
            values.append(np.broadcast_to(prints[:, None, None], ok.shape)[ok])
    return np.concatenate(keys), np.concatenate(values)


def compare(keys: np.ndarray, prints: np.ndarray, distance: int, piece: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked fingerprints among those that share an anchor. ``keys`` are sorted, and so are the
    fingerprints of each. Those at home are compared with all; where an anchor has more
    fingerprints than there are ways to change ``distance`` bits, those ways are looked up."""
    flips = np.array([sum(1 << p for p in c) for w in range(1, distance + 1) for c in combinations(range(64), w)], np.uint64).view(np.int64)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    group = np.repeat(np.arange(len(starts)), sizes)
    at_home = np.flatnonzero((home_anchor(prints) == keys) & (sizes[group] > 1))
    looked_up = sizes[group[at_home]] > 4 * len(flips)
    for i in at_home[looked_up]:
        own = prints[starts[group[i]] : starts[group[i]] + sizes[group[i]]]
        sought = prints[i] ^ flips
        place = np.minimum(np.searchsorted(own, sought), len(own) - 1)
        hit = sought[own[place] == sought]
        yield np.full(len(hit), prints[i]), hit
    rest = at_home[~looked_up]
    ends = np.cumsum(sizes[group[rest]])
    at = 0
    while at < len(rest):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + piece, side="right")))
        some = rest[at:to]
        n = sizes[group[some]]
        other = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[some]], n)
        one, two = np.repeat(prints[some], n), prints[other]
        near = (one != two) & (np.bitwise_count((one ^ two).view(np.uint64)) <= distance)
        yield one[near], two[near]
        at = to


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` (column fingerprint, long)
    as all pairs of at most ``distance`` differing bits do. Within a task only a spanning star of
    each component is kept."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for i in range(0, len(values), 2048):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in anchors(values[i : i + 2048], distance)], ["anchor", "fingerprint"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.int64)

        def linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = [x for x in compare(keys, prints, distance) if len(x[0])] if len(keys) else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in to_stars(*map(np.concatenate, zip(*found)))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            if len(keys) > PIECE:
                whole = int(np.searchsorted(keys, keys[-1]))
                yield from linked(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        yield from linked(keys, prints)

    sent = prints.select("fingerprint").distinct().mapInArrow(spread, "anchor long, fingerprint long")
    return sent.repartition("anchor").sortWithinPartitions("anchor", "fingerprint").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, text_hash, fingerprint, group) per row of ``docs`` (doc_id, text): group is the smallest
    fingerprint reachable over links of at most ``distance`` bits, so copies and near copies share it.

    Null and empty texts have fingerprint 0; repeated rows stay repeated; an empty table gives none.
    Fingerprints are computed once and checkpointed, without the texts."""
    checkpoint_dir(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", shingle).alias("fingerprint")).checkpoint()
    roots = connect(fingerprint_links(marked, distance)).select(F.col("node").alias("fingerprint"), "root")
    return marked.join(roots, "fingerprint", "left").select("doc_id", "text_hash", "fingerprint", F.coalesce("root", "fingerprint").alias("group"))


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest doc_id (null last).
    Of rows with the same doc_id and text any one stays."""
    groups = near_duplicates(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")
    chosen = groups.groupBy("group").agg(F.min(order).alias("c")).select(key(F.col("c.doc_id"), F.col("c.text_hash")))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), key(F.col("doc_id"), F.xxhash64("text")))
    return keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def key(doc_id: Column, text_hash: Column) -> Column:
    """A document's id and text as one value that is never null."""
    return F.struct(doc_id.isNull().alias("none"), F.coalesce(doc_id, F.lit(0)).alias("id"), text_hash.alias("hash")).alias("key")


def document_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Per document its fingerprint in hexadecimal and the smallest doc_id of its group."""
    groups = near_duplicates(docs, shingle, distance)
    first = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return groups.join(first, "group").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
