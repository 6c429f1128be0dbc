"""Scoring texts with a hashed maximum-entropy language model.

A token is predicted in steps. First its class: a softmax over weights that hashed features of
the tokens before it select: the last word, the one before it, and the classes of the last two
and of the two before the last. Then, in a class of several words, the word's bucket by hash: a
softmax over weights that the same features select together with the class. Last the word, by its
frequency in its bucket. Words never seen share the weight of those seen once in their class and are
spelt out byte by byte, so that all texts together have at most probability one. The letters A-Z
count as a-z.

A class is one very frequent word, the end of a text, or a group of similarly spelt words. The
vocabulary is never gathered: each block of documents asks the parts that hold its words for
their counts over all training documents.

Rows of numbers are summed as complex ones, which adds two columns at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.repeats import cuts
from fundlake.llm.words import Words, hash_words, slices, split_words
from fundlake.session import checkpoint_dir

BLOCK_BYTES = 12 << 20
#: Classes and spelling: bytes of text in which a word counts once, how rare a word may be there to have a class
#: of its own, cells that words are gathered in by their spelling, and pieces that the sums are sent in.
STRETCH_BYTES, HEAVY, CELLS, SLICES = 8 << 20, 1 << 10, 1 << 12, 64
CLASSES, FREQUENT, AXES = 40, 15, 16
#: Buckets of a class's words; as many as classes, so that the weights of both steps fit one table.
BUCKETS = CLASSES
ROWS, CONTEXTS = 1 << 13, 1 << 13
FEATURES = 4
BATCH, RATE = 4096, 1.0
SMALL_GROUP = 6  # tokens of a batch with the same feature that are summed side by side
END = np.uint64(0x5851F42D4C957F2D)


class Shape(NamedTuple):
    """Frequent words by sorted hash, the centres of the spelling classes, their axes by byte pair, and
    the logarithm of each byte after hashed ones before it (256 for the edge of a word)."""

    frequent: np.ndarray
    centres: np.ndarray
    axes: np.ndarray
    spelling: np.ndarray


class Tokens(NamedTuple):
    """A block's tokens (each text's words and its end) as distinct tokens, with their classes and spelling."""

    texts: np.ndarray
    which: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray
    spelt: np.ndarray


def byte_pairs(words: Words, some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte and the end of the words ``some``: the byte before, itself, and where each word starts."""
    lengths = words.lengths[some] + 1
    starts = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(starts, lengths) + np.repeat(words.starts[some], lengths)
    now = words.data[np.minimum(at, len(words.data) - 1)].astype(np.int64)
    now[starts + lengths - 1] = 256
    before = np.roll(now, 1)
    before[starts] = 256
    return before, now, starts


def contexts(before: np.ndarray, now: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The three bytes before each byte, within its word, as one of ``CONTEXTS`` numbers."""
    second, third = np.roll(before, 1), np.roll(before, 2)
    second[starts] = third[starts] = 256
    third[(starts + 1)[starts + 1 < len(now)]] = 256
    return (before + 257 * second + 257 * 257 * third) * 2654435761 % (1 << 32) >> 32 - CONTEXTS.bit_length() + 1


def spelling_places(words: Words, some: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each word as the mean of its byte pairs' directions, of length one."""
    out = np.zeros((len(some), AXES), np.float32)
    for i in range(0, len(some), 1 << 15):
        before, now, starts = byte_pairs(words, some[i : i + (1 << 15)])
        if len(starts):
            out[i : i + (1 << 15)] = np.add.reduceat(axes.view(np.complex64)[before * 257 + now], starts).view(np.float32)
    return out / np.maximum(1e-9, np.sqrt((out * out).sum(1, keepdims=True)))


def shape_sums(batches: Iterable[pa.RecordBatch], axes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What classes and spelling are fitted on, summed over a task's texts: how often a byte follows another
    and a context, and the places of words by the signs of their first coordinates. A word counts once for
    each stretch of ``STRETCH_BYTES``, in its place by the root of its count. Slices below zero hold the byte
    before each context and the counts of words that make up more than one in ``HEAVY`` of a stretch."""
    pairs, longer, places = np.zeros(257 * 257), np.zeros(CONTEXTS * 257), np.zeros((AXES + 1, CELLS))
    last, heavy = np.zeros(CONTEXTS, np.int64), [np.zeros((0, 2), np.uint64)]
    for batch in batches:
        for a, b in slices(batch["text"], STRETCH_BYTES):
            words = split_words(batch["text"].slice(a, b - a), lower=True)
            values, first, which = distinct(hash_words(words))
            if not len(values):
                continue
            n = np.bincount(which)
            often = n * HEAVY > len(which)
            heavy.append(np.stack([values[often], n[often].astype(np.uint64)], 1))
            after = []
            for i in range(0, len(first), 1 << 15):
                before, now, starts = byte_pairs(words, first[i : i + (1 << 15)])
                context = contexts(before, now, starts)
                pairs += np.bincount(before * 257 + now, minlength=len(pairs))
                after.append((context * 257 + now).astype(np.int32))
                np.maximum.at(last, context, before)
            longer += np.bincount(np.concatenate(after), minlength=len(longer))
            place, weight = spelling_places(words, first, axes), np.sqrt(n)
            cell = (place[:, : CELLS.bit_length() - 1] > 0) @ (1 << np.arange(CELLS.bit_length() - 1))
            for i, column in enumerate([*place.T, np.ones(len(n))]):
                places[i] += np.bincount(cell, column * weight, CELLS)
    sums = np.array_split(np.concatenate([pairs, longer, places.reshape(-1)]), SLICES)
    data = [add_heavy(heavy).tobytes(), last.tobytes(), *(x.tobytes() for x in sums)]
    yield pa.RecordBatch.from_pydict({"slice": pa.array(range(-2, SLICES), pa.int64()), "data": pa.array(data, pa.binary())})


def add_heavy(counts: list[np.ndarray]) -> np.ndarray:
    """Rows of word hashes and counts, one for each word."""
    rows = np.concatenate(counts)
    values, which = np.unique(rows[:, 0], return_inverse=True)
    return np.stack([values, np.bincount(which.reshape(-1), rows[:, 1], len(values)).astype(np.uint64)], 1)


def add_sums(key: tuple[pa.Scalar, ...], parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One slice of all tasks' sums."""
    at, total = key[0].as_py(), None
    for data in (x.as_buffer() for batch in parts for x in batch["data"]):
        own = np.frombuffer(data, np.uint64).reshape(-1, 2) if at == -2 else np.frombuffer(data, np.int64 if at == -1 else np.float64)
        total = own if total is None else add_heavy([total, own]) if at == -2 else np.maximum(total, own) if at == -1 else total + own
    yield pa.RecordBatch.from_pydict({"slice": pa.array([at], pa.int64()), "data": pa.array([total.tobytes()], pa.binary())})


def fit_shape(docs: DataFrame, seed: int = 11) -> Shape:
    """Classes and spelling from all texts of ``docs``; only sums of a fixed size reach the driver."""
    rng = np.random.default_rng(seed)
    axes = rng.normal(size=(257 * 257, AXES)).astype(np.float32)
    added = docs.select("text").mapInArrow(lambda batches: shape_sums(batches, axes), "slice long, data binary")
    table = added.groupBy("slice").applyInArrow(add_sums, "slice long, data binary").toArrow().sort_by("slice")
    centres = rng.normal(size=(CLASSES - FREQUENT - 1, AXES)).astype(np.float32)
    if not len(table):
        return Shape(np.zeros(0, np.uint64), centres, axes, np.full((CONTEXTS, 257), -np.log10(257), np.float32))
    heavy, last, *sums = [x.as_buffer() for x in table["data"]]
    words, last = np.frombuffer(heavy, np.uint64).reshape(-1, 2), np.frombuffer(last, np.int64)
    frequent = np.sort(words[np.argsort(-words[:, 1].astype(np.int64), kind="stable")[:FREQUENT], 0])
    pairs, longer, places = np.split(np.concatenate([np.frombuffer(x, np.float64) for x in sums]), [257 * 257, 257 * 257 + CONTEXTS * 257])
    pairs, longer = 1 + pairs.reshape(257, 257), longer.reshape(CONTEXTS, 257)
    short = pairs / pairs.sum(1, keepdims=True)
    spelling = np.log10((longer + 4 * short[last]) / (longer.sum(1, keepdims=True) + 4))
    places = places.reshape(AXES + 1, CELLS).T
    places = places[places[:, -1] > 0]
    if len(places):
        unit = lambda x: x / np.maximum(1e-9, np.sqrt((x * x).sum(-1, keepdims=True)))
        towards, weight = unit(places[:, :-1]), places[:, -1] / places[:, -1].sum()
        centres = towards[rng.choice(len(places), len(centres), replace=len(places) < len(centres), p=weight)]
        for _ in range(12):
            near = (towards @ centres.T).argmax(1)
            for k in np.unique(near):
                centres[k] = unit(places[near == k, :-1].sum(0))
    return Shape(frequent, centres.astype(np.float32), axes, spelling.astype(np.float32))


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order, where each comes first, and which one stands at each place. Hashing
    all values and sorting the distinct ones is several times faster than sorting all."""
    coded = pa.array(values).dictionary_encode()
    names, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(names)
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    which = place[which]
    first = np.empty_like(order)
    first[which[::-1]] = np.arange(len(which) - 1, -1, -1)
    return names[order], first, which


def block_tokens(docs: pa.Table, shape: Shape, spell: bool = False) -> Tokens:
    """The tokens of a block; how probable each is by its spelling only if ``spell``."""
    words = split_words(docs["text"], lower=True)
    text = words.text_of()
    texts = words.texts + np.arange(len(words.texts))
    tokens, origin = np.full(texts[-1], END), np.full(texts[-1], -1)
    at = np.arange(len(text)) + text
    tokens[at], origin[at] = hash_words(words), np.arange(len(text))
    hashes, first, which = distinct(tokens)
    own = origin[first]
    real = np.flatnonzero(own >= 0)
    classes, spelt = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
    for i in range(0, len(real), 1 << 15):
        some = real[i : i + (1 << 15)]
        classes[some] = 1 + FREQUENT + (spelling_places(words, own[some], shape.axes) @ shape.centres.T).argmax(1)
        if not spell:
            continue
        before, now, starts = byte_pairs(words, own[some])
        spelt[some] = np.add.reduceat(shape.spelling[contexts(before, now, starts), now], starts)
    if len(shape.frequent):
        place = np.minimum(np.searchsorted(shape.frequent, hashes), len(shape.frequent) - 1)
        found = (shape.frequent[place] == hashes) & (own >= 0)
        classes[found] = 1 + place[found]
    return Tokens(texts, which, hashes, classes, spelt)


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The bucket of each token within its class."""
    return (hashes >> np.uint64(24)).astype(np.int64) % BUCKETS


def training(docs: pa.Table, tokens: Tokens) -> np.ndarray:
    """Whether each token is in a document to learn from."""
    return np.repeat(~docs["held_out"].to_numpy(), np.diff(tokens.texts))


def ask_counts(docs: pa.Table, shape: Shape, bits: int) -> pa.Table:
    """A block's distinct tokens, dealt out by hash, with how often its training documents have them."""
    tokens = block_tokens(docs, shape)
    own = np.bincount(tokens.which[training(docs, tokens)], minlength=len(tokens.hashes))
    at = cuts(tokens.hashes, bits)
    some = np.flatnonzero(np.diff(at))
    pieces = lambda x, t: pa.array([x[at[i] : at[i + 1]].astype(t).tobytes() for i in some], pa.binary())
    return pa.table({"part": pa.array(some, pa.int64()), "block": pa.array([docs["block"][0].as_py()] * len(some), pa.int64()),
                     "hashes": pieces(tokens.hashes, np.uint64), "counts": pieces(own, np.uint32), "classes": pieces(tokens.classes, np.uint8)})


def add_counts(asked: pa.Table) -> pa.Table:
    """Answers each block with its tokens' counts over all; one more row per bucket of a class has that bucket's sums."""
    read = lambda name, t: [np.frombuffer(x.as_buffer(), t) for x in asked[name]]
    hashes, counts, classes = read("hashes", np.uint64), read("counts", np.uint32), read("classes", np.uint8)
    values, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    total = np.bincount(which.reshape(-1), np.concatenate(counts)).astype(np.int64)
    answers = np.split(total[which.reshape(-1)], np.cumsum([len(h) for h in hashes])[:-1])
    cell, seen = np.concatenate(classes)[first].astype(np.int64) * BUCKETS + buckets(values), total > 0
    sums = [np.bincount(cell[seen], w, CLASSES * BUCKETS).astype(np.int64) for w in (total[seen], seen[seen], total[seen] == 1)]
    rows, none = len(answers), [None] * CLASSES * BUCKETS
    return pa.table({
        "block": pa.array([*asked["block"].to_pylist(), *none], pa.int64()), "part": pa.array([*asked["part"].to_pylist(), *none], pa.int64()),
        "counts": pa.array([*(a.tobytes() for a in answers), *none], pa.binary()), "cell": pa.array([*[None] * rows, *range(len(none))], pa.int64()),
        **{name: pa.array([*[None] * rows, *s.tolist()], pa.int64()) for name, s in zip(("n", "types", "once"), sums)}})


def features(tokens: Tokens) -> np.ndarray:
    """The weight rows that the tokens before each token select; a text's start counts as its end."""
    word, kind = tokens.hashes[tokens.which], tokens.classes[tokens.which].astype(np.uint64)
    place = np.arange(len(word)) - np.repeat(tokens.texts[:-1], np.diff(tokens.texts))

    def back(x: np.ndarray, steps: int, edge: np.uint64) -> np.ndarray:
        x = np.roll(x, steps)
        x[place < steps] = edge
        return x

    one, two = back(word, 1, END), back(word, 2, END)
    k1, k2, k3 = (back(kind, i, np.uint64(0)) for i in (1, 2, 3))
    rows = [one, two, k1 * np.uint64(CLASSES) + k2, k2 * np.uint64(CLASSES) + k3]
    return np.stack([(r % np.uint64(ROWS)).astype(np.int32) + i * ROWS for i, r in enumerate(rows)], 1)


def with_class(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The weight rows, after those for classes, that the same features select together with each token's class."""
    mixed = (rows * CLASSES + classes[:, None]).astype(np.uint32) * np.uint32(2654435761) >> np.uint32(32 - ROWS.bit_length() + 1)
    return mixed.astype(np.int32) + np.arange(FEATURES, 2 * FEATURES, dtype=np.int32) * ROWS


def chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The probability of each class or bucket; ``bias`` is one row for all or one for each."""
    x = weights[rows[:, 0]] + bias
    for i in range(1, FEATURES):
        x += weights[rows[:, i]]
    x -= x.max()
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    if sums.min() < 1e-30:  # a row far below the greatest needs its own scale
        return chances_by_row(weights, bias, rows)
    x /= sums[:, None]
    return x


def chances_by_row(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    x = weights[rows].sum(1) + bias
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def group_sums(values: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each group's rows of ``values``; groups lie in ``order``, the largest first. Most are small: their
    first, second, ... rows are added for all groups at a time, and only what is left group by group."""
    out = values[order[starts]]
    for k in range(1, SMALL_GROUP):
        more = np.count_nonzero(sizes > k)
        out[:more] += values[order[starts[:more] + k]]
    more = np.count_nonzero(sizes > SMALL_GROUP)
    if more:
        left = sizes[:more] - SMALL_GROUP
        at = np.cumsum(left) - left
        places = np.arange(left.sum()) + np.repeat(starts[:more] + SMALL_GROUP - at, left)
        out[:more] += np.add.reduceat(values.view(np.complex64)[order[places]], at).view(np.float32)
    return out


def descend(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray, truth: np.ndarray, given: np.ndarray | None = None) -> None:
    """One pass of gradient steps over training tokens, changing ``weights``: those of buckets if the classes are ``given``."""
    for i in range(0, len(rows), BATCH):
        some, kind = rows[i : i + BATCH], truth[i : i + BATCH]
        start = bias
        if given is not None:
            start, some = bias[given[i : i + BATCH]], with_class(some, given[i : i + BATCH])
        error = chances(weights, start, some)
        error[np.arange(len(kind)), kind] -= 1
        for f in range(FEATURES):
            order = np.argsort((some[:, f] % ROWS).astype(np.int16), kind="stable")
            at = some[order, f]
            starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
            n = np.diff(np.append(starts, len(at)))
            largest = np.argsort(-n)
            starts, n = starts[largest], n[largest]
            weights[at[starts]] -= group_sums(error, order, starts, n) * (RATE / FEATURES / (n + 2)).astype(np.float32)[:, None]


def learn(docs: pa.Table, shape: Shape, bias: np.ndarray, inner: np.ndarray, start: np.ndarray) -> pa.Table:
    """What a block's training documents change in the weights, by feature."""
    tokens = block_tokens(docs, shape)
    mine = training(docs, tokens)
    after = start.copy()
    rows, kind, bucket = features(tokens)[mine], tokens.classes[tokens.which][mine], buckets(tokens.hashes)[tokens.which][mine]
    descend(after, bias, rows, kind)
    some = kind > FREQUENT
    descend(after, inner, rows[some], bucket[some], kind[some])
    moved = (after - start).reshape(FEATURES * 32, -1)
    return pa.table({"slice": pa.array(range(len(moved)), pa.int64()), "tokens": pa.array([int(mine.sum())] * len(moved), pa.int64()),
                     "change": pa.array([m.astype(np.float16).tobytes() for m in moved], pa.binary())})


def learner(start: Broadcast, shape: Shape, bias: np.ndarray, inner: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    return lambda docs: learn(docs, shape, bias, inner, start.value)


def average(key: tuple[pa.Scalar, ...], changes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean change of a slice of the weights, by number of tokens, one block after another."""
    total, weight = 0.0, 0
    for batch in changes:
        for n, change in zip(batch["tokens"].to_pylist(), batch["change"]):
            total, weight = total + n * np.frombuffer(change.as_buffer(), np.float16).astype(np.float64), weight + n
    yield pa.RecordBatch.from_pydict({"slice": pa.array([key[0].as_py()], pa.int64()), "change": pa.array([(total / max(1, weight)).astype(np.float32).tobytes()], pa.binary())})


def score(docs: pa.Table, answers: pa.Table, shape: Shape, cells: np.ndarray, bias: np.ndarray, inner: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Token counts and logarithmic probabilities of each text of a block."""
    tokens = block_tokens(docs, shape, spell=True)
    counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in answers.sort_by("part")["counts"]])
    sums = cells.sum(1)
    n, types, once = sums[:, 0].sum(), sums[:, 1].sum(), sums[:, 2] + 0.5
    part = (sums[:, 1] + 1) / (types + CLASSES)  # how much of what can be spelt falls into each class
    spare = np.where(counts > 0, np.log10(np.maximum(counts, 1)), np.log10(once[tokens.classes] / part[tokens.classes]) + tokens.spelt)
    within = spare - np.log10(sums[tokens.classes, 0] + once[tokens.classes])
    within[tokens.hashes == END] = 0
    bucket, bucketed = buckets(tokens.hashes), (counts > 0) & (tokens.classes > FREQUENT)
    within[bucketed] += np.log10(sums[tokens.classes, 0][bucketed] / cells[tokens.classes, bucket, 0][bucketed])
    base = np.log10((counts + 0.1) / (n + 0.1 * (types + 1)))
    rows, kind = features(tokens), tokens.classes[tokens.which]
    chance = np.empty(len(kind))
    for i in range(0, len(kind), BATCH):
        p = chances(weights, bias, rows[i : i + BATCH])
        chance[i : i + BATCH] = np.log10(np.maximum(p[np.arange(len(p)), kind[i : i + BATCH]], 1e-30))
    several = np.flatnonzero(bucketed[tokens.which])
    for i in range(0, len(several), BATCH):
        some = several[i : i + BATCH]
        p = chances(weights, inner[kind[some]], with_class(rows[some], kind[some]))
        chance[some] += np.log10(np.maximum(p[np.arange(len(p)), bucket[tokens.which[some]]], 1e-30))
    add = lambda x: np.add.reduceat(x, tokens.texts[:-1])
    return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": pa.array(np.diff(tokens.texts)),
                     "n_known": pa.array(add((counts > 0)[tokens.which].astype(np.int64))), "train_tokens": pa.array([int(n)] * len(docs), pa.int64()),
                     "base_score": pa.array(add(base[tokens.which])), "score": pa.array(add(chance + within[tokens.which]))})


def score_documents(docs: DataFrame, held_out: Column, rounds: int = 2) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs`` (doc_id, text).

    The model learns from rows where ``held_out`` is false. base_score is the sum of log10 of smoothed
    token frequencies, score the model's log10 probability of the text. Null texts are empty: an end only.
    In each round the blocks start from the same weights, take gradient steps over the training
    documents of that round, and the mean of their changes is added; every document is learnt from once."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = 1 + total // BLOCK_BYTES, max(1, (total >> 26).bit_length())
    shape = fit_shape(docs.where(~held_out & F.col("text").isNotNull()))
    keyed = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    texts = keyed.groupBy("block")
    asked = texts.applyInArrow(lambda d: ask_counts(d, shape, bits), "part long, block long, hashes binary, counts binary, classes binary")
    answers = asked.groupBy("part").applyInArrow(add_counts, "block long, part long, counts binary, cell long, n long, types long, once long").checkpoint()
    cells = np.zeros((CLASSES * BUCKETS, 3))
    for r in answers.where("cell is not null").groupBy("cell").agg(F.sum("n"), F.sum("types"), F.sum("once")).collect():
        cells[r[0]] = r[1:]
    cells = cells.reshape(CLASSES, BUCKETS, 3)
    share = lambda n: np.log((n + 0.5) / (n + 0.5).sum(-1, keepdims=True)).astype(np.float32)
    bias, inner = share(cells[:, :, 0].sum(1)), share(cells[:, :, 0])
    weights = np.zeros((2 * FEATURES * ROWS, CLASSES), np.float32)
    for turn in range(rounds):
        start = spark.sparkContext.broadcast(weights)
        some = keyed.where(~F.col("held_out") & (F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn))
        changes = some.groupBy("block").applyInArrow(learner(start, shape, bias, inner), "slice long, tokens long, change binary")
        table = changes.groupBy("slice").applyInArrow(average, "slice long, change binary").toArrow().sort_by("slice")
        if len(table):
            weights = weights + np.concatenate([np.frombuffer(c.as_buffer(), np.float32) for c in table["change"]]).reshape(weights.shape)
    final = spark.sparkContext.broadcast(weights)
    return texts.cogroup(answers.where("block is not null").groupBy("block")).applyInArrow(
        lambda d, a: score(d, a, shape, cells, bias, inner, final.value),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
