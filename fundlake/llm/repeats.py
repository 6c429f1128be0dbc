"""Removing passages that an earlier document has, by suffix trees split by prefix.

Every place in a text begins a suffix; two suffixes that share their first words meet below one
node of the corpus's suffix tree, and a node as deep as the passage length is a repeated
passage. The tree is built in parts that fit in memory: a part holds all suffixes with certain
prefixes, which are longer where a prefix is common. Documents are handled in blocks of bounded
size. Each block first learns, from short hashes, which of its passages any other block has.
All others are leaves that no repeat runs through, so only the rest enter the trees, once per
block however often the block repeats them."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import Words, hash_words, pair_hash, split_words

#: Text in a block, and text that prefixes are counted on to share the suffixes out.
BLOCK_BYTES, COUNTED_BYTES = 12 << 20, 8 << 20
LAST = np.iinfo(np.int64).max
SKETCH = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary())])
MARKS = pa.schema([("block", pa.int64()), ("part", pa.int64()), ("shared", pa.binary())])
BRANCH = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("symbols", pa.binary()), ("first", pa.binary()), ("steps", pa.binary())])
REPEAT = pa.schema([("block", pa.int64()), ("passages", pa.binary())])
CLEAN = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in schema)


def span_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on; near the end it runs past it and means nothing."""
    total, at, power, size = None, 0, words, 1
    while size <= length:
        if length & size:
            shifted = np.roll(power, -at)
            total = shifted if total is None else pair_hash(total, shifted)
            at += size
        power, size = pair_hash(power, np.roll(power, -size)), size * 2
    return total


class Passages(NamedTuple):
    """The passages of a block: where each begins, which distinct one it is, and for the distinct
    ones, in order of their hashes, the hash, the smallest document and a place in it."""

    words: Words
    hashes: np.ndarray
    begins: np.ndarray
    which: np.ndarray
    distinct: np.ndarray
    first: np.ndarray
    place: np.ndarray


def block_passages(docs: pa.Table, length: int) -> Passages:
    words = split_words(docs["text"])
    hashes = hash_words(words)
    text = words.text_of()
    begins = np.flatnonzero(np.arange(len(text)) + length <= words.texts[1:][text])
    if not len(begins):
        none = np.zeros(0, np.int64)
        return Passages(words, hashes, begins, none, none.astype(np.uint64), none, none)
    rank = docs["doc_id"].fill_null(LAST).to_numpy()[text[begins]]
    keys = span_hashes(hashes, length)[begins]
    order = np.argsort(keys)
    new = np.append(True, np.diff(keys[order]) != 0)
    starts = np.flatnonzero(new)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(rank[order], starts)
    place = np.empty(len(starts), np.int64)
    earliest = rank == first[which]
    place[which[earliest]] = begins[earliest]
    return Passages(words, hashes, begins, which, keys[order][starts], first, place)


def cuts(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where sorted hashes change their leading bits, for all values of these."""
    return np.searchsorted(hashes >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def sketch(docs: pa.Table, length: int, bits: int) -> pa.Table:
    """32 bits of each distinct passage's hash, dealt out by the bits before them."""
    found, block = block_passages(docs, length).distinct, docs["block"][0].as_py()
    short, at = (found << np.uint64(bits) >> np.uint64(32)).astype(np.uint32), cuts(found, bits)
    rows = [(i, block, short[at[i] : at[i + 1]].tobytes()) for i in np.flatnonzero(np.diff(at))]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([], [], []), SKETCH.types)], schema=SKETCH)


def mark_shared(sketches: pa.Table) -> pa.Table:
    """For each block's hashes, a bit that says whether another block has the same."""
    own = [np.unique(np.frombuffer(h.as_buffer(), np.uint32), return_inverse=True) for h in sketches["hashes"]]
    every = np.sort(np.concatenate([x[0] for x in own]))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    marks = [np.packbits(np.isin(values, twice, assume_unique=True)[back]) for values, back in own]
    return pa.table([sketches["block"], sketches["part"], pa.array([m.tobytes() for m in marks], pa.binary())], schema=MARKS)


def common_prefixes(texts: pa.Table, most: float) -> list[np.ndarray]:
    """Hashes of the one-, two- and four-word prefixes of more than a share of ``most`` of all suffixes."""
    hashes = hash_words(split_words(texts["text"]))
    out = []
    for length in (1, 2, 4):
        values, n = np.unique(span_hashes(hashes, length), return_counts=True) if len(hashes) else (hashes, hashes)
        out.append(values[n > most * len(hashes)])
    return out


def branches(docs: pa.Table, marks: pa.Table, length: int, bits: int, common: list[np.ndarray], trees: int) -> pa.Table:
    """The block's shared passages as suffixes, dealt to trees by the shortest prefix that is not common.

    A passage is known by its number among the block's distinct ones, which stays the same when the
    block's rows arrive in another order; a place in the texts would not."""
    if not len(docs) or not len(marks):
        return BRANCH.empty_table()
    found = block_passages(docs, length)
    sizes = np.diff(cuts(found.distinct, bits))
    marks = marks.sort_by("part")
    shared = np.concatenate([np.unpackbits(np.frombuffer(m.as_buffer(), np.uint8), count=int(sizes[p.as_py()])) for p, m in zip(marks["part"], marks["shared"])]).astype(bool)
    number, place, first = np.flatnonzero(shared), found.place[shared], found.first[shared]
    prefix, open_ = found.distinct[shared], np.ones(len(place), bool)
    for size, known in zip((1, 2, 4), common):
        value = span_hashes(found.hashes, size)[place]
        rare = open_ & ~np.isin(value, known)
        prefix[rare], open_ = value[rare] + np.uint64(size), open_ & ~rare
    tree = (prefix % np.uint64(trees)).astype(np.int64)
    third = (length + 2) // 3
    symbols = np.stack([span_hashes(found.hashes, n)[place + i] >> np.uint64(32) for i, n in ((0, third), (third, third), (2 * third, length - 2 * third))]).astype(np.uint32)
    block, rows = docs["block"][0].as_py(), []
    for t in np.unique(tree):
        own = tree == t
        rows.append((t, block, symbols[:, own].tobytes(), first[own].tobytes(), np.diff(number[own], prepend=0).astype(np.uint32).tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, BRANCH.types)], schema=BRANCH)


def repeated(suffixes: pa.Table) -> pa.Table:
    """Builds one tree by sorting its suffixes; those that share a deep node with an earlier document repeat it.

    Neighbours in sorted order that agree in all their words hang below one node of passage depth."""
    symbols = np.concatenate([np.frombuffer(s.as_buffer(), np.uint32).reshape(3, -1) for s in suffixes["symbols"]], axis=1)
    first = np.concatenate([np.frombuffer(f.as_buffer(), np.int64) for f in suffixes["first"]])
    number = [np.cumsum(np.frombuffer(s.as_buffer(), np.uint32), dtype=np.int64) for s in suffixes["steps"]]
    front = symbols[0].astype(np.uint64) << np.uint64(32) | symbols[1]
    order = np.lexsort((first, symbols[2], front))
    node = np.append(True, (np.diff(front[order]) != 0) | (np.diff(symbols[2][order]) != 0))
    earliest = first[order][np.flatnonzero(node)][np.cumsum(node) - 1]
    again = np.zeros(len(first), bool)
    again[order] = first[order] > earliest
    ends = np.cumsum([len(n) for n in number])
    rows = [(b.as_py(), n[again[e - len(n) : e]].astype(np.uint32).tobytes()) for b, n, e in zip(suffixes["block"], number, ends) if again[e - len(n) : e].any()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 2, REPEAT.types)], schema=REPEAT)


def clean(docs: pa.Table, repeats: pa.Table, length: int) -> pa.Table:
    """The texts of a block without the words of passages that an earlier document has."""
    if not len(docs):
        return CLEAN.empty_table()
    found = block_passages(docs, length)
    words, lengths = found.words, found.words.lengths
    text = words.text_of()
    keep = np.ones(len(text), bool)
    if len(found.begins):
        elsewhere = np.zeros(len(found.distinct), bool)
        for passages in repeats["passages"]:
            elsewhere[np.frombuffer(passages.as_buffer(), np.uint32)] = True
        rank = docs["doc_id"].fill_null(LAST).to_numpy()[text[found.begins]]
        gone = found.begins[elsewhere[found.which] | (rank > found.first[found.which])]
        cover = np.zeros(len(text) + 1, np.int64)
        cover[gone] += 1
        cover[gone + length] -= 1
        keep = np.cumsum(cover[:-1]) == 0
    spaced = np.full(len(words.data) + len(text), 0x20, np.uint8)
    letter = np.ones(len(spaced), bool)
    letter[words.starts[1:] + np.arange(len(text))] = False
    spaced[letter] = words.data
    kept = np.flatnonzero(keep)
    last = kept[np.append(text[kept][1:] != text[kept][:-1], True)] if len(kept) else kept
    taken = np.repeat(keep, lengths + 1)
    taken[words.starts[last + 1] + last] = False
    size = (lengths + 1) * keep
    size[last] -= 1
    offsets = np.append(0, np.cumsum(size))[words.texts]
    texts = pa.LargeStringArray.from_buffers(len(docs), pa.py_buffer(offsets), pa.py_buffer(spaced[taken])).cast(pa.string())
    n = np.diff(words.texts)
    return pa.table([docs["doc_id"], pa.array(n), pa.array(n - np.diff(np.append(0, np.cumsum(keep))[words.texts])), texts], schema=CLEAN)


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row of ``docs`` (doc_id, text): text keeps, joined by single
    spaces, the words outside every passage of ``length`` words that a document with a smaller doc_id has.

    Passages are judged on the texts as given. A null doc_id comes after all others; rows with the same
    doc_id don't take from each other. Null and empty texts have no words."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = 1 + total // BLOCK_BYTES, max(1, (total >> 24).bit_length())
    trees = 1 << bits
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, COUNTED_BYTES / max(1, total)))).select("text").toArrow()
    common = common_prefixes(some, 1 / (4 * trees))
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text").groupBy("block")
    shared = texts.applyInArrow(lambda d: sketch(d, length, bits), ddl(SKETCH)).groupBy("part").applyInArrow(mark_shared, ddl(MARKS))
    suffixes = texts.cogroup(shared.groupBy("block")).applyInArrow(lambda d, m: branches(d, m, length, bits, common, trees), ddl(BRANCH))
    repeats = suffixes.groupBy("tree").applyInArrow(repeated, ddl(REPEAT))
    return texts.cogroup(repeats.groupBy("block")).applyInArrow(lambda d, r: clean(d, r, length), ddl(CLEAN))
