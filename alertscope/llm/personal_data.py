"""Personal data in text: patterns propose spans, checksums confirm them, nearby words settle doubtful ones."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.workspace import read_table

#: Kinds that a pattern and a check settle alone, in report order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a stronger checksum or supporting words.
FURTHER_KINDS = ("iban", "local_phone")

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
#: Characters of an IBAN by country, without spaces.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: What follows the start, by length; countries without a known length may have any.
IBAN_REST = {n: re.compile(rf"(?: ?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])") for n in {*IBAN_LENGTHS.values()}}
ANY_IBAN_REST = re.compile(r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{2,5}\)?[ ./-][0-9]{3,4}[ -][0-9]{3,4}(?![0-9])")
ANY_DIGIT = re.compile("[0-9]")

#: Words that speak for a kind when they stand shortly before a span.
CONTEXT = {
    "email": re.compile(r"(?i)mail|contact|write"),
    "ip": re.compile(r"(?i)\bip\b|host|server|address"),
    "card": re.compile(r"(?i)card|visa|credit|debit|payment"),
    "phone": re.compile(r"(?i)phone|tel|call|mobile|fax"),
    "iban": re.compile(r"(?i)iban|account|bank|transfer"),
    "local_phone": re.compile(r"(?i)phone|tel[.:]|call|mobile|fax"),
}
CONTEXT_REACH = 40
#: Score of a span by its pattern and check alone, the gain from context, and the least score of a reported span.
PATTERN_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
CONTEXT_GAIN = 0.2
LEAST_SCORE = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        value = int(c) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has remainder 1."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(done, at + 1))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for chain in DOTTED_NUMBERS.finditer(text):
        parts = chain.group().split(".")
        start = chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in CARD_NUMBER.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in PHONE_NUMBER.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    start = IBAN_START.search(text)
    while start:
        rest = IBAN_REST.get(IBAN_LENGTHS.get(start.group()[:2]), ANY_IBAN_REST).match(text, start.end())
        confirmed = rest and passes_mod97((start.group() + rest.group()).replace(" ", ""))
        if confirmed:
            yield start.start(), rest.end()
        start = IBAN_START.search(text, rest.end() if confirmed else start.end())


def _local_phones(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in LOCAL_PHONE.finditer(text))


def overlap_test(spans: list[Span]) -> Callable[[int, int], bool]:
    """A test whether a stretch of text shares a character with any of ``spans``, by binary search."""
    ordered = sorted((s.start, s.end) for s in spans)
    starts = [start for start, _ in ordered]
    furthest = list(accumulate((end for _, end in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return overlaps


def find_personal_data(text: str) -> list[Span]:
    """Spans of one text in report order; offsets count characters, ends are exclusive."""
    digits = ANY_DIGIT.search(text) is not None
    finders = [("email", _emails)] if "@" in text else []
    if digits:
        finders += [("ip", _addresses), ("card", _cards)]
        finders += [("phone", _phones)] if "+" in text else []
        finders += [("iban", _ibans), ("local_phone", _local_phones)]
    found: list[Span] = []
    for kind, find in finders:
        # spans of one kind never overlap each other, so the earlier kinds are enough
        taken = overlap_test(found) if kind in FURTHER_KINDS else None
        for start, end in find(text):
            near = CONTEXT[kind].search(text[max(0, start - CONTEXT_REACH) : start])
            score = PATTERN_SCORE[kind] + (CONTEXT_GAIN if near else 0)
            if taken is None or (score >= LEAST_SCORE and not taken(start, end)):
                found.append(Span(kind, start, end, score))
    return found


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans`` for each document; null and empty texts have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_personal_data(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPAN_TYPE)], ["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def kind_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of those, and all spans."""
    found = personal_data_spans(read_table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [kind_count("spans", kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
