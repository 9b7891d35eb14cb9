"""Webhook delivery of report payloads.

A transport answers one POST with an HTTP status (None for a timeout or a
refused connection). Attempts stop at the first 2xx or after the configured
number of attempts. Two transports exist:

* recorded answers (``period_start``, ``attempt``, ``http_status``), applied
  as a join, where a missing answer means 200;
* a Python callable ``(payload, idempotency_key) -> status`` used from
  ``mapInPandas``, for a live endpoint. The period start is the idempotency
  key, so a receiver can drop a repeated post after a task retry.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertscope import config
from alertscope.functions.periods import utc_text

Transport = Callable[[str, str], "int | None"]
OUTCOME_SCHEMA = "period_start timestamp, period_end timestamp, delivered boolean, attempts int, http_status int"


def _ok(status):
    return F.coalesce((status >= 200) & (status <= 299), F.lit(False))


def deliver_recorded(
    outbox: DataFrame,
    responses: DataFrame,
    attempts: int = config.WEBHOOK_ATTEMPTS,
    key: Sequence[str] = ("period_start", "period_end"),
) -> DataFrame:
    """Outcome per outbox row from recorded transport answers, which are found by the first ``key`` column."""
    answers = responses.groupBy(key[0]).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("attempt").cast("int"), F.col("http_status")))).alias("_answers")
    )
    joined = outbox.join(answers, key[0], "left")
    m = F.col("_answers")
    status = [
        F.when(F.coalesce(F.map_contains_key(m, F.lit(k)), F.lit(False)), F.element_at(m, F.lit(k))).otherwise(F.lit(200))
        for k in range(1, attempts + 1)
    ]
    # attempts made: the first successful attempt, else all of them
    used = F.lit(attempts)
    for k in range(attempts, 0, -1):
        used = F.when(_ok(status[k - 1]), F.lit(k)).otherwise(used)
    last_status = F.element_at(F.array(*status), used)
    return joined.select(
        *key,
        _ok(last_status).alias("delivered"),
        used.cast("int").alias("attempts"),
        last_status.cast("int").alias("http_status"),
    )


def deliver_live(
    outbox: DataFrame,
    transport: Transport,
    attempts: int = config.WEBHOOK_ATTEMPTS,
    waits: Sequence[float] = config.WEBHOOK_RETRY_WAITS,
) -> DataFrame:
    """POST each payload with retries from Python workers (Arrow batches)."""

    def post(batches):
        for pdf in batches:
            out = []
            for start, end, payload, key in zip(pdf["period_start"], pdf["period_end"], pdf["payload"], pdf["_key"]):
                status, made = None, 0
                for attempt in range(attempts):
                    made = attempt + 1
                    try:
                        status = transport(payload, key)
                    except Exception:  # a failed attempt counts like a timeout
                        status = None
                    if status is not None and 200 <= status <= 299:
                        break
                    if attempt < attempts - 1 and attempt < len(waits):
                        time.sleep(waits[attempt])
                ok = status is not None and 200 <= status <= 299
                out.append((start, end, ok, made, status))
            yield pd.DataFrame(out, columns=["period_start", "period_end", "delivered", "attempts", "http_status"]).astype(
                {"attempts": "int32", "http_status": "Int32"}
            )

    keyed = outbox.select("period_start", "period_end", "payload", utc_text(F.col("period_start")).alias("_key"))
    return keyed.mapInPandas(post, OUTCOME_SCHEMA)


def deliver(outbox: DataFrame, transport, dry_run: bool = False) -> DataFrame:
    """Delivery outcome per outbox row; a dry run posts nothing and returns no rows."""
    if dry_run:
        return outbox.sparkSession.createDataFrame([], OUTCOME_SCHEMA)
    if isinstance(transport, DataFrame):
        return deliver_recorded(outbox, transport)
    return deliver_live(outbox, transport)


def post_cards(cards: DataFrame, transport: Transport, key_col: str = "file_name",
               attempts: int = config.WEBHOOK_ATTEMPTS, waits: Sequence[float] = config.WEBHOOK_RETRY_WAITS) -> DataFrame:
    """POST one card per row (``key_col``, ``payload``) with retries; the key is the idempotency key."""
    schema = f"{key_col} string, delivered boolean, attempts int, http_status int"

    def post(batches):
        for pdf in batches:
            out = []
            for key, payload in zip(pdf[key_col], pdf["payload"]):
                status, made = None, 0
                for attempt in range(attempts):
                    made = attempt + 1
                    try:
                        status = transport(payload, key)
                    except Exception:  # a failed attempt counts like a timeout
                        status = None
                    if status is not None and 200 <= status <= 299:
                        break
                    if attempt < attempts - 1 and attempt < len(waits):
                        time.sleep(waits[attempt])
                out.append((key, status is not None and 200 <= status <= 299, made, status))
            yield pd.DataFrame(out, columns=[key_col, "delivered", "attempts", "http_status"]).astype(
                {"attempts": "int32", "http_status": "Int32"}
            )

    return cards.select(key_col, "payload").mapInPandas(post, schema)
