"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict formats always count. Besides, loose patterns propose many more spans, which may overlap,
and boosted trees judge each by its shape and surroundings. They learn from the corpus itself, to tell
proposals that hold a strict match from all others. The trees never see the mark that the strict
format insists on (the @, the plus, the check digit), so they recognise the same thing written
without it. Such a proposal is no mistake: it has no label. Mistakes are proposals that a check of
their format refutes, such as a card number with a wrong check digit. A kind's threshold is the
lowest at which nearly none of those are accepted in held-out documents."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.boosting import Tree, boost, chances

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Loose patterns and the kinds that each proposes.
LOOSE = [
    (re.compile(r"[\w.%+-]{1,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,64}(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]{1,64}){1,5}"), ("email",)),
    (re.compile(r"(?<![0-9])[0-9]{1,4}(?:\s?[.,]\s?[0-9]{1,4}){3}"), ("ip",)),
    (re.compile(r"[+(]?(?<![0-9])[0-9](?:[ ()./-]{0,3}[0-9]){6,18}"), ("card", "phone")),
]
#: Greater lengths and counts in a span's shape are taken as this, so that shapes repeat.
LARGE = 24
#: Every match of a loose pattern has one of these.
MARKS = re.compile(r"[0-9@]|[(\[]at[)\]]")
FOUND = "struct<base: array<struct<kind: string, start: int, end: int>>, spans: array<struct<kind: string, start: int, end: int>>>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @, the name reaching back as far as it can: to the last address at most."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_check(digits: str) -> bool:
    """The check digit of card numbers: from the right, every second digit doubled, the digits' sum ends in 0."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all strict matches, in order of start and then of ``KINDS``."""
    out = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if "." in text:
        out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    out += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 12 <= len(d := digits_of(m[0])) <= 19 and passes_check(d)]
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return [(a, KINDS[k], b) for a, k, b in sorted(out)]


def shape(text: str, start: int, end: int) -> list[int]:
    """Format and surroundings of a span, without the marks that strict formats insist on."""
    span = text[start:end].lstrip("+(")
    groups = re.findall(r"[0-9]+", span)
    before, after = text[max(0, start - 24) : start], text[end : end + 1]
    last = before.rstrip(" :=(+").rpartition(" ")[2].lower()
    return [min(int(x), LARGE) for x in (
        len(digits_of(span)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0), len(groups[0]) if groups else 0,
        len(groups[-1]) if groups else 0, span.count("."), span.count("-"), span.count(" "), span.count(")"), span.count("/") + span.count(","),
        sum(c.isalpha() for c in span), len(re.split(r"\W+", span)[-1]), before[-1:].isalnum(), after.isalnum(), before[-1:] in "\"'=", len(last), any(c.isdigit() for c in before),
    )]


def proposals(text: str) -> list[tuple[str, int, int]]:
    if not MARKS.search(text):
        return []
    return [(kind, m.start(), m.end()) for pattern, kinds in LOOSE for m in pattern.finditer(text) for kind in kinds]


def refuted(kind: str, span: str) -> bool:
    """Whether a proposal can't be of its kind, however it is written."""
    digits = digits_of(span)
    if kind == "email":
        return not re.split(r"\W+", span)[-1].isalpha()
    if kind == "ip":
        return any(int(p) > 255 for p in re.findall(r"[0-9]+", span))
    if kind == "card":
        return not (12 <= len(digits) <= 19 and passes_check(digits))
    return not 9 <= len(digits) <= 15 or refuted("ip", span) is False and len(re.findall(r"[0-9]+", span)) == 4 and span.count(".") == 3


class Judge(NamedTuple):
    """Trees and threshold of each kind that can be told with confidence."""

    trees: dict[str, list[Tree]]
    limits: dict[str, float]


def threshold(chance: np.ndarray, truth: np.ndarray, wrong: np.ndarray, times: np.ndarray, precision: float) -> float | None:
    """The lowest chance from which on strict matches make up at least ``precision`` of them and the refuted.

    It is half the mean chance of strict matches at least: where one in ten lacks the mark, nine in ten
    is as certain as the trees can be. Each row counts ``times``."""
    labelled = (truth > 0) | wrong
    order = np.argsort(-chance[labelled], kind="stable")
    sorted_, right, n = chance[labelled][order], truth[labelled][order], times[labelled][order]
    good = np.flatnonzero((np.cumsum(n * right) >= precision * np.cumsum(n)) & np.append(np.diff(sorted_) != 0, True)[: len(order)])
    return max(0.5, float(np.average(chance, weights=truth * times)) / 2, float(sorted_[good[-1]])) if len(good) else None


def count_shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many proposals of each kind, label and shape a batch of texts has; a third of the texts are for tests."""
    for batch in batches:
        found: Counter[tuple[str, bool, bool, bool, bytes]] = Counter()
        for text, hash_ in zip(batch["text"].to_pylist(), batch["hash"].to_pylist()):
            if not (proposed := proposals(text)):
                continue
            strict = {(k, a + (text[a] == "+"), b) for a, k, b in strict_spans(text)}
            for kind, a, b in proposed:
                true = any((kind, x, y) in strict for x in (a - 1, a, a + 1) for y in (b - 1, b, b + 1))
                found[kind, hash_ % 3 == 0, true, not true and refuted(kind, text[a:b]), bytes(shape(text, a, b))] += 1
        if found:
            columns = [*zip(*found), [*found.values()]]
            types = (pa.string(), pa.bool_(), pa.bool_(), pa.bool_(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "test", "truth", "wrong", "shape", "n"])


def fit_judge(docs: DataFrame, precision: float = 0.98) -> Judge:
    """Learns from the proposals of all ``docs`` (doc_id, text). They are counted by shape, of which there are few,
    and the trees grow from these counts as they would from the proposals one by one."""
    texts = docs.where(F.col("text").isNotNull()).select("text", F.xxhash64("doc_id", "text").alias("hash"))
    counted = texts.mapInArrow(count_shapes, "kind string, test boolean, truth boolean, wrong boolean, shape binary, n long")
    table = counted.groupBy("kind", "test", "truth", "wrong", "shape").agg(F.sum("n").alias("n")).toPandas().sort_values(["kind", "shape", "truth", "wrong"])
    trees, limits = {}, {}
    for kind, own in table.groupby("kind"):
        rows = np.frombuffer(b"".join(own["shape"]), np.uint8).reshape(len(own), -1).astype(float)
        truth, test, n = own["truth"].to_numpy(float), own["test"].to_numpy(bool), own["n"].to_numpy(float)
        if not truth[~test].any() or not truth[test].any():
            continue
        grown = boost(rows[~test], truth[~test], n[~test])
        limit = threshold(chances(grown, rows[test]), truth[test], own["wrong"].to_numpy(bool)[test], n[test], precision)
        if limit is not None:
            trees[kind], limits[kind] = grown, limit
    return Judge(trees, limits)


class Taken:
    """Stretches of a text that have been given away, found by bisection."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for a, b in sorted(spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.starts.append(a)
                self.ends.append(b)

    def free(self, a: int, b: int) -> bool:
        i = bisect_left(self.starts, b)
        return i == 0 or self.ends[i - 1] <= a

    def take(self, a: int, b: int) -> None:
        i = bisect_left(self.starts, a)
        self.starts.insert(i, a)
        self.ends.insert(i, b)


def added_spans(text: str, strict: list[tuple[int, str, int]], judge: Judge) -> list[tuple[int, str, int]]:
    """Accepted proposals clear of strict matches; of overlapping ones the most certain."""
    taken = Taken((a, b) for a, _, b in strict)
    open_ = [(k, a, b) for k, a, b in proposals(text) if k in judge.trees and taken.free(a, b) and not refuted(k, text[a:b])]
    scored = []
    for kind in {k for k, _, _ in open_}:
        own = [(a, b) for k, a, b in open_ if k == kind]
        chance = chances(judge.trees[kind], np.array([shape(text, a, b) for a, b in own], float))
        scored += [(-p, a, kind, b) for p, (a, b) in zip(chance.tolist(), own) if p >= judge.limits[kind]]
    kept: list[tuple[int, str, int]] = []
    for _, a, kind, b in sorted(scored):
        if taken.free(a, b):
            taken.take(a, b)
            kept.append((a, kind, b))
    return sorted(kept)


def personal_data(text: str | Column, judge: Judge) -> Column:
    """Spans of a text column in characters, by start and then as ``KINDS`` has them: base holds the strict
    matches, spans also what ``judge`` adds. Null and empty texts have none."""

    def listed(found: list[tuple[int, str, int]]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for a, k, b in sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))]

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        base, spans = [], []
        for value in texts:
            text = value.as_py() or ""
            strict = strict_spans(text)
            base.append(listed(strict))
            spans.append(listed([*strict, *added_spans(text, strict, judge)]))
        return pa.StructArray.from_arrays([pa.array(base, SPANS), pa.array(spans, SPANS)], ["base", "spans"])

    return find(text)
