"""Telling a text's language by its words, backing off to letters.

Words seen in training score by their logarithmic frequency in each language. Any other word
scores by its character pieces: the longest pieces of which the model knows one, then shorter
ones, down to single letters. A text's language is that with the highest sum."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.words import slices, split_words

UNKNOWN = "und"
LONGEST = 4
SCORED_BYTES = 2 << 20
REMEMBERED = 1 << 17
#: What each language has in the model at least, as far as it has so many: different texts (about) and words.
LEAST_TEXTS, LEAST_WORDS = 2_000, 1_000


class LanguageModel(NamedTuple):
    """Logarithmic frequencies by language, one row each for words and for pieces of words."""

    languages: list[str]
    words: dict[str, int]
    pieces: dict[str, int]
    scores: np.ndarray


def letters(word: bytes) -> str:
    """A word in lower case without anything that is not a letter."""
    text = word.decode("utf-8", "replace")
    return (text if text.isalpha() else "".join(filter(str.isalpha, text))).lower()


def pieces(word: str, length: int) -> list[str]:
    edged = f" {word} " if length > 1 else word
    return [edged[i : i + length] for i in range(len(edged) - length + 1)]


def log_frequencies(names: list[str], languages: np.ndarray, counts: np.ndarray, width: int) -> tuple[dict[str, int], np.ndarray]:
    """A row for each distinct name and its logarithmic share of each language's counts."""
    rows: dict[str, int] = {}
    at = np.array([rows.setdefault(n, len(rows)) for n in names], np.int64)
    table = np.bincount(at * width + languages, counts, len(rows) * width).reshape(-1, width) + 0.5
    return rows, np.log(table / table.sum(0)).astype(np.float32)


def train(docs: DataFrame, most_docs: int = 20_000, most_words: int = 50_000) -> LanguageModel:
    """Learns from ``docs`` (text, lang), of which rows without a language count for nothing.

    Reads a sample of about ``most_docs`` documents, the same share of each language's text hashes but more
    of rare languages, and keeps the ``most_words`` most frequent pairs of word and language besides the most
    frequent words of each language. So the model is bounded and has every language."""
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    total = sum(r.n for r in sizes)
    step = 1 << 30
    share = most_docs / max(1, total)
    rare = {r.lang: int(step * min(1.0, LEAST_TEXTS / r.texts)) for r in sizes if LEAST_TEXTS / r.texts > share}
    limit = F.lit(int(step * min(1.0, share)))
    if rare:
        limit = F.coalesce(F.create_map(*[F.lit(x) for pair in rare.items() for x in pair])[F.col("lang")], limit)
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(step)) < limit)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                counts[lang].update(text.encode().split())
        for lang, words in counts.items():
            merged: Counter = Counter()
            for word, n in words.items():
                merged[letters(word)] += n
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(merged)), pa.array(merged.keys(), pa.string()), pa.array(merged.values(), pa.int64())], ["lang", "word", "n"])

    counted = sample.mapInArrow(count, "lang string, word string, n long").where("word != ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    own = counted.withColumn("place", place).where(F.col("place") <= LEAST_WORDS).drop("place")
    rows = sorted(set(counted.orderBy(F.desc("n"), "word", "lang").limit(most_words).union(own).collect()))
    languages = sorted({r.lang for r in rows})
    if not rows:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    lang, n = np.array([languages.index(r.lang) for r in rows]), np.array([r.n for r in rows])
    words, scores = log_frequencies([r.word for r in rows], lang, n, len(languages))
    numbered, tables = {}, [scores]
    for length in range(1, LONGEST + 1):
        parts = [pieces(r.word, length) for r in rows]
        sizes = [len(p) for p in parts]
        found, scores = log_frequencies([x for p in parts for x in p], np.repeat(lang, sizes), np.repeat(n, sizes), len(languages))
        numbered |= {piece: row + sum(map(len, tables)) for piece, row in found.items()}
        tables.append(scores)
    return LanguageModel(languages, words, numbered, np.concatenate(tables))


def rows_of(word: str, model: LanguageModel) -> list[int]:
    """The rows whose mean is a word's score: its own, or those of its longest known pieces."""
    if (known := model.words.get(word)) is not None:
        return [known]
    for length in range(LONGEST, 0, -1):
        if found := [model.pieces[p] for p in pieces(word, length) if p in model.pieces]:
            return found
    return []


class WordScores:
    """Scores of words seen lately, so that a word that comes again is looked up once."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.zeros((0, len(model.languages) + 1), np.float32)

    def of(self, words: list[bytes]) -> np.ndarray:
        """A row for each word: its score by language, equal in all where nothing of it is known, and
        whether it has letters."""
        if len(self.rows) > REMEMBERED:
            self.rows.clear()
            self.table = self.table[:0]
        new = [w for w in words if w not in self.rows]
        plain = [letters(w) for w in new]
        found = [rows_of(p, self.model) if p else [] for p in plain]
        sizes = np.array([len(f) for f in found], np.int64)
        added = np.zeros((len(new), self.table.shape[1]), np.float32)
        if sizes.any():
            flat = self.model.scores[[r for f in found for r in f]]
            some = sizes > 0
            added[some, :-1] = np.add.reduceat(flat, (np.cumsum(sizes) - sizes)[some]) / sizes[some, None]
        added[:, -1] = [p != "" for p in plain]
        self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        self.table = np.concatenate([self.table, added])
        return self.table[[self.rows[w] for w in words]]


def score_texts(texts: pa.Array, scores: WordScores) -> pa.StructArray:
    """The best language of each text and its share of the probability; each distinct word is scored once."""
    languages = scores.model.languages
    if not languages:
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang", "score"])
    words = split_words(texts)
    encoded = words.as_arrow().dictionary_encode()
    table = scores.of(encoded.dictionary.to_pylist())
    sums = np.zeros((len(texts), len(languages) + 1))
    full = np.flatnonzero(np.diff(words.texts))
    if len(full):
        rows = encoded.indices.to_numpy(zero_copy_only=False)
        for column in range(sums.shape[1]):
            sums[full, column] = np.add.reduceat(table[rows, column], words.texts[full], dtype=np.float64)
    best = sums[:, :-1].argmax(1)
    share = 1 / np.exp(sums[:, :-1] - sums[np.arange(len(texts)), best][:, None]).sum(1)
    lettered = sums[:, -1] > 0
    names = pa.array(languages).take(pa.array(best))
    return pa.StructArray.from_arrays([pc.if_else(pa.array(lettered), names, UNKNOWN), pa.array(np.where(lettered, share, 0.0))], ["lang", "score"])


def predict(text: str | Column, model: Broadcast) -> Column:
    """(lang, score) of a text column; ``und`` and 0 for null and texts without letters. ``model`` is a
    broadcast LanguageModel."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = WordScores(model.value)
        for texts in batches:
            done = [score_texts(texts.slice(a, b - a), scores) for a, b in slices(texts, SCORED_BYTES)]
            yield pa.concat_arrays(done) if done else score_texts(texts, scores)

    return of(text)
