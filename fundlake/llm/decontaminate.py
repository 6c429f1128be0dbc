"""Finding and cutting out passages of benchmark items in documents.

An item's phrases are all its windows of a fixed number of words; a shorter item is one phrase.
Each batch of documents gets an FM-index of its own, in which all phrases are searched at once.
Words that no item has cannot be part of a phrase, so the index holds only runs of item words
that are long enough for the shortest phrase."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.phrase_index import PhraseIndex
from fundlake.llm.words import NOT_ALPHANUMERIC, slices, split_words

#: Text indexed at once, and benchmark text searched in one go; more is searched in several.
INDEXED_BYTES, ITEM_BYTES = 4 << 20, 32 << 20
HITS = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = "struct<n_words: long, hits: array<struct<first: long, last: long, start: long, end: long>>, items: array<long>>"


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers, filled up with 0, their lengths, and the items of each."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: np.ndarray


def item_phrases(items: pa.Table, window: int) -> Phrases:
    """All phrases of ``items`` (item_id, text). Items without words or id have none to report."""
    words = split_words(items["text"], NOT_ALPHANUMERIC, lower=True)
    encoded = words.as_arrow().dictionary_encode()
    numbers = np.append(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1, np.zeros(window, np.int64))
    counts = np.diff(words.texts)
    item = words.text_of()
    place = np.arange(len(item)) - words.texts[item]
    begins = np.flatnonzero((place == 0) | (place + window <= counts[item]))
    lengths = np.minimum(counts[item[begins]], window)
    rows = numbers[begins[:, None] + np.arange(window)] * (np.arange(window) < lengths[:, None])
    rows, at = np.unique(rows, axis=0, return_inverse=True)
    ids = pc.fill_null(items["item_id"].combine_chunks().cast(pa.int64()), -1).to_numpy(zero_copy_only=False)[item[begins]]
    pairs = np.unique(np.stack([at.reshape(-1), ids], 1), axis=0) if len(at) else np.zeros((0, 2), np.int64)
    return Phrases(encoded.dictionary, rows, (rows > 0).sum(1), np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pairs[:, 1])


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)


def search_texts(texts: pa.Array, phrases: Phrases) -> pa.StructArray:
    """For each text its number of words, the merged runs of words inside phrases (word numbers and
    byte offsets) and the items whose phrases occur."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    sizes = np.diff(words.texts)
    hits, hit_text, found = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
    if len(phrases.lengths) and len(words.origin):
        numbers = pc.fill_null(pc.index_in(words.as_arrow(), value_set=phrases.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        known = numbers > 0
        begins = known & ~np.append(False, known[:-1])
        opening = words.texts[:-1][sizes > 0]
        begins[opening] = known[opening]
        run = np.cumsum(begins) - 1
        long_enough = np.bincount(run[known], minlength=1) >= phrases.lengths.min()
        places = np.flatnonzero(known & long_enough[run])
        if len(places):
            shift = np.append(0, np.cumsum(np.diff(run[places]) != 0))
            joined = np.zeros(len(places) + shift[-1] + 1, np.int64)
            origin = np.zeros_like(joined)
            at = np.arange(len(places)) + shift
            joined[at], origin[at] = numbers[places], places
            phrase, where = PhraseIndex(joined).find(phrases.words, phrases.lengths)
            first = origin[where]
            text = np.searchsorted(words.texts, first, side="right") - 1
            cover = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(cover, first, 1)
            np.add.at(cover, first + phrases.lengths[phrase], -1)
            inside = np.cumsum(cover[:-1]) > 0
            opens = inside & ~np.append(False, inside[:-1])
            opens[opening] = inside[opening]
            closes = inside & ~np.append(inside[1:], False)
            ends = words.texts[1:][sizes > 0] - 1
            closes[ends] = inside[ends]
            a, b = np.flatnonzero(opens), np.flatnonzero(closes)
            hit_text = np.searchsorted(words.texts, a, side="right") - 1
            begin = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64))[hit_text]
            hits = np.stack([a - words.texts[hit_text], b + 1 - words.texts[hit_text], words.origin[a] - begin, words.origin[b] + words.lengths[b] - begin], 1)
            seen = np.unique(np.stack([text, phrase], 1), axis=0)
            n = np.diff(phrases.owners)[seen[:, 1]]
            found = np.unique(np.stack([np.repeat(seen[:, 0], n), phrases.items[expand(phrases.owners[seen[:, 1]], n)]], 1), axis=0)
            found = found[found[:, 1] >= 0]
    every = np.arange(len(texts) + 1)
    spans = pa.StructArray.from_arrays([pa.array(hits[:, i]) for i in range(4)], fields=list(HITS))
    return pa.StructArray.from_arrays([
        pa.array(sizes), pa.ListArray.from_arrays(pa.array(np.searchsorted(hit_text, every), pa.int32()), spans),
        pa.ListArray.from_arrays(pa.array(np.searchsorted(found[:, 0], every), pa.int32()), pa.array(found[:, 1])),
    ], ["n_words", "hits", "items"])


def merge_hits(lists: pa.Array) -> pa.Array:
    """Lists of hits, each sorted and with overlaps joined."""
    out = []
    for hits in lists.to_pylist():
        merged: list[dict] = []
        for h in sorted(hits, key=lambda h: h["first"]):
            if merged and h["first"] < merged[-1]["last"]:
                if h["last"] > merged[-1]["last"]:
                    merged[-1] |= {"last": h["last"], "end": h["end"]}
            else:
                merged.append(dict(h))
        out.append(merged)
    return pa.array(out, pa.list_(HITS))


def searcher(parts: list[Phrases]) -> Callable[[str | Column], Column]:
    """Searches a text column for phrases in one or more parts, with one index for each piece of a batch."""

    def find(texts: pa.Array) -> pa.StructArray:
        found = [search_texts(texts, p) for p in parts]
        if len(found) == 1:
            return found[0]
        joined = lambda name: [[x for part in row for x in part] for row in zip(*(f.field(name).to_pylist() for f in found))]
        items = pa.array([sorted(set(i)) for i in joined("items")], found[0].field("items").type)
        return pa.StructArray.from_arrays([found[0].field("n_words"), merge_hits(pa.array(joined("hits"), pa.list_(HITS))), items], ["n_words", "hits", "items"])

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        done = [find(texts.slice(a, b - a)) for a, b in slices(texts, INDEXED_BYTES)]
        return pa.concat_arrays(done) if done else find(texts)

    # Else Spark would push a filter on the result below it and search every text twice.
    return search.asNondeterministic()


def benchmark_hits(text: str | Column, benchmark: DataFrame, window: int = 10) -> Column:
    """What ``benchmark`` (item_id, text) shares with a text column: n_words, hits and items.

    Words are runs of digits, letters and characters beyond ASCII, lower-cased in A-Z. Null and
    empty texts have none. Every task holds
    all items, so the benchmark must fit a task's memory many times over: up to some 100 MB of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    some = lambda part: benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", "text").toArrow()
    return searcher([item_phrases(some(part), window) for part in range(parts)])(text)


def cut_out(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the bytes from start to end of each hit; empty for null."""
    out = []
    for text, spans in zip(texts.cast(pa.binary()).to_pylist(), hits.to_pylist()):
        at, parts, text = 0, [], text or b""
        for s in spans:
            parts.append(text[at : s["start"]])
            at = s["end"]
        out.append(b"".join([*parts, text[at:]]).decode())
    return pa.array(out, pa.string())


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every passage shared with ``benchmark`` cut out of text. Documents of which no word
    is left go; those without hits stay as they are, null and empty texts too."""
    marked = docs.select(F.struct(*docs.columns).alias("row"), benchmark_hits("text", benchmark, window).alias("found"))
    hit = F.size("found.hits") > 0
    left = F.col("found.n_words") > F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"])
    text = F.when(hit, F.arrow_udf(cut_out, "string")(F.when(hit, F.col("row.text")), F.col("found.hits"))).otherwise(F.col("row.text"))
    return marked.where(~hit | left).select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
