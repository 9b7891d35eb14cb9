"""Secrets in text, with Spark expressions only.

Patterns find assignments, access keys and hexadecimal strings. Beyond them,
long strings of mixed letters and digits are secrets when some window of them
has high Shannon entropy for its character class and no allow-list pattern
explains the string.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.workspace import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
#: (kind, pattern whose group 1 is the span, group that must be long, its least length), in report order.
BASE_PATTERNS = (
    ("assign", ASSIGNMENT, 2, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    ("hex", r"([0-9a-f]{16,})", 1, 16),
)

#: Strings that may be random: long runs of the base-64 alphabet with a letter and a digit.
CANDIDATE = r"((?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,})"
#: Strings that look random but are no secrets: UUIDs, placeholders, paths and runs of one character.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|sample|placeholder|x{6}|0123456|abcdef",
    r"^/?([A-Za-z]+[0-9]{0,4}[/_-])+[A-Za-z]*[0-9]{0,4}$",
    r"(.)\1{7}",
)
WINDOW = 20
#: Least entropy in bits of a window, by the string's characters.
HEX_ENTROPY = 3.0
MIXED_ENTROPY = 3.6


def pattern_spans(text: Column, kind: str, pattern: str, long_group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end, value); too short ones are dropped afterwards."""
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(long_group)).alias("long"),
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string>>")

    def follow(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("value"))
        kept = F.when(F.length(piece["long"]) >= least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), follow, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring ASCII characters.

    The window's character counts, and the sum of n log n over them, change
    only for the character that enters and the one that leaves.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def change(state: Column, code: Column, by: int) -> Column:
        n = F.element_at(state["counts"], code)
        counts = F.transform(state["counts"], lambda c, k: F.when(k + 1 == code, c + by).otherwise(c))
        return F.struct(counts.alias("counts"), (state["sum"] + weight(n + by) - weight(n)).alias("sum"), state["best"].alias("best"))

    def step(state: Column, k: Column) -> Column:
        entered = change(state, F.ascii(F.substring(value, k, F.lit(1))), 1)
        # an aggregate over one element binds the struct, which the next expressions use several times
        bound = F.aggregate(
            F.array(F.ascii(F.substring(value, k - window, F.lit(1)))), entered, lambda s, code: F.when(k > window, change(s, code, -1)).otherwise(s)
        )
        return F.aggregate(
            F.array(F.lit(0)),
            bound,
            lambda s, _: F.struct(
                s["counts"].alias("counts"),
                s["sum"].alias("sum"),
                F.when(k >= window, F.greatest(s["best"], math.log2(window) - s["sum"] / window)).otherwise(s["best"]).alias("best"),
            ),
        )

    start = F.struct(F.array_repeat(F.lit(0), 127).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda s: s["best"])


def secret_spans(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id``, ``base`` spans by pattern and further ``random`` spans by entropy; null and empty texts have none."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(
        "doc_id",
        *(pattern_spans(text, *pattern).alias(pattern[0]) for pattern in BASE_PATTERNS),
        pattern_spans(text, "random", CANDIDATE, 1, WINDOW).alias("candidates"),
    )
    gathered = found.select("doc_id", F.concat(*(kind for kind, *_ in BASE_PATTERNS)).alias("base"), "candidates")

    def is_secret(span: Column) -> Column:
        known = F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        least = F.when(span["value"].rlike("^[0-9a-fA-F]+$"), HEX_ENTROPY).otherwise(MIXED_ENTROPY)
        explained = F.lit(False)
        for pattern in allowed:
            explained = explained | span["value"].rlike(pattern)
        return F.when(known | explained, False).otherwise(window_entropy(span["value"]) >= least)

    return gathered.select("doc_id", "base", F.filter("candidates", is_secret).alias("random"))


def kind_count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of those, and all spans by start."""
    kinds = [kind for kind, *_ in BASE_PATTERNS] + ["random"]

    def by_start(spans: Column) -> Column:
        order = F.array(*map(F.lit, kinds))
        keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("nth"), s["end"], s["kind"]))
        return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secret_spans(read_table(spark, base_dir, "documents"))
    counts = [kind_count("base", kind).alias(f"n_{kind}") for kind in kinds[:-1]]
    return found.select(
        "doc_id", *counts, F.sha2(by_start(F.col("base")), 256).alias("base_sha256"), by_start(F.concat("base", "random")).alias("spans")
    )
