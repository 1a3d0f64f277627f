"""Finding personal data: fixed patterns, and a trained span model for what they leave."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm.span_model import TYPES, SpanModel, trained_model
from aurum.llm.tables import read_corpus
from aurum.llm.words import bounded

PATTERN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PATTERN_KINDS, *TYPES]

# The part of an address before "@" is found from there, so a long text without one costs nothing.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# An attempt inside a number cannot succeed where the one at its start failed.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
BESIDE = 40  # characters before a number that the span model sees
APART = 16  # numbers further apart are looked at separately


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def _emails(text: str) -> Iterator[Span]:
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            last = host.end()
            yield Span(start, last, "email")
        at = text.find("@", max(at + 1, last))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and international phone numbers, by start and kind."""
    found = list(_emails(text))
    found += [Span(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(*match.span(), "card"))
    found += [Span(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _gaps(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Stretches with digits outside the spans already taken, with some text before them."""
    free, spans = 0, iter([*taken, Span(len(text), len(text), "")])
    for span in spans:
        digit = DIGIT.search(text, free, max(free, span.start))
        while digit:
            begin = end = digit.start()
            while digit and digit.start() - end <= APART:
                end = digit.end()
                digit = DIGIT.search(text, end, span.start)
            left = max(free, begin - BESIDE)
            if left > free:  # not in the middle of a word
                space = text.find(" ", left, begin)
                left = space + 1 if space >= 0 else left
            while end < span.start and text[end].isalnum():
                end += 1
            yield left, end
            free = end
            digit = DIGIT.search(text, free, max(free, span.start))
        free = max(free, span.end)


def personal_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed patterns, and all spans: those and what the model finds beside them."""
    fixed = pattern_spans(text)
    added = [Span(left + a, left + b, kind) for left, right in _gaps(text, fixed) for a, b, kind in model.decode(text[left:right])]
    return fixed, sorted(fixed + added, key=lambda s: (s.start, KINDS.index(s.kind)))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fixed, spans) for every row: lists of (kind, start, end) in code points, end exclusive.

    fixed holds the matches of fixed patterns, spans those and the model's. Null texts have none.
    """
    model = trained_model()
    struct = "array<struct<kind: string, start: int, end: int>>"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [{"kind": s.kind, "start": s.start, "end": s.end} for s in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in bounded(batches, "text"):
            fixed, spans = zip(*(personal_spans(text.as_py() or "", model) for text in batch["text"]), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(as_rows, fixed), kind), pa.array(map(as_rows, spans), kind)], ["doc_id", "fixed", "spans"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, f"doc_id long, fixed {struct}, spans {struct}")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read_corpus(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERN_KINDS), F.sha2(written("fixed"), 256).alias("base_sha256"), written("spans").alias("spans"))
