"""Grouping, trend and report rendering on small hand-built alert rows."""

from pyspark.sql import functions as F

from alertscope.operators import aggregate as agg
from alertscope.operators import reports
from alertscope.operators.alerts import active_alerts, upsert_alerts, with_calendar_period
from tests.helpers import aware, utc

SCHEMA = (
    "file_name string, alert_timestamp timestamp, operation string, service string, alert_type string, "
    "severity string, condition string, occurrence_count bigint, time_window string, "
    "affected_pages array<string>, status string, related_logs_url string, subject string, raw_text string"
)


def alert(name, ts, op, count=1, pages=("cart",), status="ACTIVE", svc="cart-api", sev="P3", subject="", url=""):
    return (name, aware(ts), op, svc, "High Duration", sev, ">1s", count, "Last 1 hour", list(pages), status, url, subject, "x")


def test_recorded_run_counts(spark):
    rows = [
        alert("a1", "2025-11-01 10:01", "removeCartLines", 11),
        alert("a2", "2025-11-01 10:02", "removeCartLines", 10),
        alert("a3", "2025-11-01 10:03", "removeCartLines", 7),
        alert("b1", "2025-11-01 10:04", "GetAddressFromZipCode", 10),
        alert("b2", "2025-11-01 10:05", "GetAddressFromZipCode", 4),
        alert("c1", "2025-11-01 10:06", "GetCartRelatedProducts", 10),
        alert("d1", "2025-11-01 10:07", "GetCartDelivery", 0),
        alert("e1", "2025-11-01 10:08", "checkout", 0),
        alert("r1", "2025-11-01 10:09", "checkout", 5, status="RECOVERED"),
    ]
    df = with_calendar_period(active_alerts(spark.createDataFrame(rows, SCHEMA)), "1h")
    got = {r["operation"]: (r["total_count"], r["total_occurrences"]) for r in agg.period_aggregate(df).collect()}
    assert got == {
        "removeCartLines": (3, 28), "GetAddressFromZipCode": (2, 14), "GetCartRelatedProducts": (1, 10),
        "GetCartDelivery": (1, 0), "checkout": (1, 0),
    }


def test_page_counting(spark):
    rows = [alert("p1", "2025-11-01 10:01", "op", 4, pages=("cart", "wallet"))]
    df = with_calendar_period(active_alerts(spark.createDataFrame(rows, SCHEMA)), "1h")
    whole = agg.period_aggregate(df).collect()
    assert [(r["total_count"], r["total_occurrences"]) for r in whole] == [(1, 4)]
    by_page = agg.period_aggregate(df, by_page=True)
    assert sorted((r["page"], r["total_count"], r["total_occurrences"]) for r in by_page.collect()) == [
        ("cart", 1, 4), ("wallet", 1, 4)
    ]
    merged = agg.merge_page_groups(by_page).collect()
    assert [(r["total_count"], r["total_occurrences"], r["affected_pages"]) for r in merged] == [(2, 8, ["cart", "wallet"])]


def test_earliest_alert_and_representatives(spark):
    rows = [
        alert("b", "2025-11-01 10:05", "op", sev="P1", subject="  ", url="https://l/1"),
        alert("a", "2025-11-01 10:05", "op", sev="P2", subject="", url=""),
        alert("c", "2025-11-01 10:09", "op", sev="P4", subject=" late subject ", url="https://l/2"),
    ]
    df = with_calendar_period(active_alerts(spark.createDataFrame(rows, SCHEMA)), "1h")
    g = agg.period_aggregate(df).first()
    assert g["severity"] == "P2"  # earliest by time, then file name
    r = agg.group_representatives(df).first()
    assert (r["subject"], r["related_logs_url"]) == ("late subject", "https://l/1")


def test_upsert_latest_wins(spark):
    base = alert("f.txt", "2025-11-01 10:00", "old")
    newer = alert("f.txt", "2025-11-01 11:00", "new")
    tie = alert("g.txt", "2025-11-01 10:00", "stored")
    old = spark.createDataFrame([base, tie], SCHEMA)
    new = spark.createDataFrame(
        [(*newer, aware("2025-11-01 11:00")), (*alert("g.txt", "2025-11-01 10:00", "parsed"), aware("2025-11-01 10:00"))],
        SCHEMA + ", ingested_at timestamp",
    )
    got = {r["file_name"]: r["operation"] for r in upsert_alerts(old, new).collect()}
    assert got == {"f.txt": "new", "g.txt": "parsed"}
    again = upsert_alerts(upsert_alerts(old, new), new)
    assert {r["file_name"]: r["operation"] for r in again.collect()} == got


def test_simple_report_order_and_total(spark):
    rows = [alert(f"a{i}", "2025-11-01 10:01", "alpha") for i in range(1)]
    rows += [alert(f"b{i}", "2025-11-01 10:02", "beta|x", subject="s" * 120) for i in range(16)]
    rows += [alert(f"c{i}", "2025-11-01 10:03", "Unknown", pages=("unknown",), svc="a" * 40) for i in range(2)]
    df = with_calendar_period(active_alerts(spark.createDataFrame(rows, SCHEMA)), "1h")
    groups = agg.period_aggregate(df).join(
        agg.group_representatives(df), ["period_start", "period_end", "operation", "service"]
    )
    rep = reports.simple_report(reports.simple_cells(groups)).first()
    lines = rep["markdown"].split("\n")
    assert lines[0] == "**Summary for last 1 hour**"
    assert lines[1] == "EST: 6:00 am to 7:00 am"  # still daylight time on Nov 1
    assert lines[4] == ""
    assert lines[5] == "| Alert name | Page(s) | Subject | Number of alerts | Related logs |"
    assert lines[7] == f"| beta\\|x | cart | {'s' * 100}… | 16 | — |"
    assert lines[8] == f"| Unknown ({'a' * 30}…) | — | — | 2 | — |"
    assert lines[9] == "| alpha | cart | — | 1 | — |"
    assert lines[10] == "| **Total** | — | — | **19** | — |"
    assert (rep["groups"], rep["total"]) == (3, 19)


def test_full_report_block(spark):
    rows = [alert("a", "2025-11-01 10:01", "getCart", 4, pages=("cart", "unknown"), sev=None)]
    df = with_calendar_period(active_alerts(spark.createDataFrame(rows, SCHEMA)), "1h")
    g = agg.period_aggregate(df).withColumn("trend_delta", F.lit(-7).cast("bigint")).withColumn("trend_direction", F.lit("IMPROVING"))
    md = reports.full_report(g).first()["markdown"].split("\n")
    assert md[4:6] == ["", "*Only triggered (non-recovered) alerts are included.*"]
    assert md[7] == "\U0001f6a8 **None - getCart** ✅"
    assert md[8] == "* **In this period:** 1 getCart alerts occurred (-7)"
    assert md[9] == "* **Service:** `cart-api`"
    assert md[11] == "* **Affected Pages:** cart, unknown"
    assert md[12] == "* **Threshold:** >1s"
    assert md[13] == "* **Monitor window (per alert):** Last 1 hour"
    assert md[14] == "* **Trend:** Improving"
    assert md[-2:] == ["", "---"]


def test_page_grouped_report_lines(spark):
    rows = [
        alert("a", "2025-11-01 10:01", "Unknown", 3, pages=("cart", "wallet"), subject="first"),
        alert("b", "2025-11-01 10:02", "Unknown", 1, pages=("unknown",)),
        alert("c", "2025-11-01 10:03", "Unknown", 1, pages=("cart",), subject="later"),
    ]
    df = with_calendar_period(active_alerts(spark.createDataFrame(rows, SCHEMA)), "1h")
    key = ["period_start", "period_end", "operation", "service", "page"]
    groups = agg.period_aggregate(df, by_page=True).join(agg.group_representatives(df, by_page=True), key)
    order = [F.col("total_count").desc(), F.col("operation"), F.col("service"), F.col("page")]
    rep = reports.simple_report(reports.simple_cells(groups, page_col="page"), order_cols=order).first()
    lines = rep["markdown"].split("\n")[7:]
    assert lines == [
        "| Unknown (path: cart) | cart | first | 2 | — |",
        "| Unknown (cart-api) | — | — | 1 | — |",
        "| Unknown (path: wallet) | wallet | first | 1 | — |",
        "| **Total** | — | — | **4** | — |",
    ]
    assert (rep["groups"], rep["total"]) == (3, 4)
