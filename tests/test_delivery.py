"""Webhook delivery with recorded answers and with a stub transport (no network)."""

from datetime import datetime, timezone

from alertscope.operators.delivery import deliver


def outbox(spark, n):
    rows = [(datetime(2025, 11, 1, h, tzinfo=timezone.utc), datetime(2025, 11, 1, h + 1, tzinfo=timezone.utc), "{}") for h in range(n)]
    return spark.createDataFrame(rows, "period_start timestamp, period_end timestamp, payload string")


def test_recorded_answers(spark):
    box = outbox(spark, 4)
    answers = spark.createDataFrame(
        [
            (datetime(2025, 11, 1, 0, tzinfo=timezone.utc), 1, 202, 5),
            (datetime(2025, 11, 1, 1, tzinfo=timezone.utc), 1, 500, 5),
            (datetime(2025, 11, 1, 1, tzinfo=timezone.utc), 2, 500, 5),
            (datetime(2025, 11, 1, 1, tzinfo=timezone.utc), 3, 200, 5),
            (datetime(2025, 11, 1, 2, tzinfo=timezone.utc), 1, None, 10000),
            (datetime(2025, 11, 1, 2, tzinfo=timezone.utc), 2, 503, 5),
            (datetime(2025, 11, 1, 2, tzinfo=timezone.utc), 3, 404, 5),
        ],
        "period_start timestamp, attempt int, http_status int, elapsed_ms int",
    )
    got = {r["period_start"].hour: (r["delivered"], r["attempts"], r["http_status"]) for r in deliver(box, answers).collect()}
    assert got == {0: (True, 1, 202), 1: (True, 3, 200), 2: (False, 3, 404), 3: (True, 1, 200)}


def test_stub_transport_retries(spark):
    box = outbox(spark, 3)
    script = {"2025-11-01 00:00:00": [202], "2025-11-01 01:00:00": [500, 500, 200], "2025-11-01 02:00:00": [None, 500, 500]}
    calls = {}

    def transport(payload, key):
        n = calls.get(key, 0)
        calls[key] = n + 1
        return script[key][n]

    from alertscope.operators import delivery

    out = delivery.deliver_live(box, transport, waits=(0.0, 0.0))
    got = {r["period_start"].hour: (r["delivered"], r["attempts"], r["http_status"]) for r in out.collect()}
    assert got == {0: (True, 1, 202), 1: (True, 3, 200), 2: (False, 3, 500)}


def test_dry_run_posts_nothing(spark):
    assert deliver(outbox(spark, 2), lambda p, k: 200, dry_run=True).count() == 0


def test_post_cards_with_stub(spark):
    cards = spark.createDataFrame([("a.txt", "{}"), ("b.txt", "{}")], "file_name string, payload string")
    answers = {"a.txt": [200], "b.txt": [500, None, 503]}
    seen = {}

    def transport(payload, key):
        n = seen.get(key, 0)
        seen[key] = n + 1
        return answers[key][n]

    from alertscope.operators.delivery import post_cards

    got = {r["file_name"]: (r["delivered"], r["attempts"], r["http_status"]) for r in post_cards(cards, transport, waits=(0, 0)).collect()}
    assert got == {"a.txt": (True, 1, 200), "b.txt": (False, 3, 503)}
