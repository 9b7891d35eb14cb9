"""Hand-derived cases for every extraction rule."""

import pytest
from pyspark.sql import functions as F
from alertscope.operators.parse import parse_alerts

KNOWN = ["getCart", "updateCart", "fetchCart"]

# Mail texts below are made up for the test; host names are neutral examples.

CASES = [
    ("hello", dict(operation="Unknown", service="Unknown Service", alert_type="Unknown Alert", severity="P3",
                   condition="Unknown Threshold", occurrence_count=0, time_window="Unknown",
                   affected_pages=["unknown"], status="ACTIVE", related_logs_url="", subject="")),
    (None, dict(operation="Parse Error", service="Unknown", alert_type="Unknown", severity="P3",
                condition="Parse failed", occurrence_count=0, time_window="Unknown", affected_pages=[],
                status="UNKNOWN", related_logs_url="", subject="")),
    ("\u0130SSUE IS F\u0131XED", dict(status="RECOVERED")),  # letters that case-blind patterns take for an i
    ("hello\n[P2] late subject\nmore", dict(subject="[P2] late subject more", severity="P2")),
    ("D365: GetAcceptPoint (Wallet Express)", dict(operation="GetAcceptPoint (Wallet Express)")),
    ("rest api: loadQuote", dict(operation="loadQuote")),
    ("Affirm: api/promos", dict(operation="api/promos")),
    ("Affirm: api/promos/v2/ABCDEFGHIJKLMNOPQRSTUVWX", dict(operation="Affirm-ABCDEFGHIJKLMNOPQRST")),
    ("Affirm: partner_abcdefghijklmnopqrstuvwxyz0123456789xyz", dict(operation="Affirm-partner_abcdefghijklmnopqrstuvwxyz0123456789xyz")),
    ("\U0001f6a8 High Latency Alert: loadQuote GraphQL API", dict(operation="loadQuote", alert_type="High Latency")),
    ("[P5] Triggered: StockLookup - P99", dict(operation="StockLookup", severity="P3", subject="[P5] Triggered: StockLookup - P99")),
    ("see Commerce/ATP/StockCheck", dict(operation="StockCheck")),
    ("API Profiling Alert - Wallet Pay Endpoint Error Rate", dict(operation="WalletPayEndpoint", alert_type="Error Rate")),
    ("GraphQL: Commerce GetZip", dict(operation="GetZip")),
    ("Alert: slow GETCART", dict(operation="GETCART")),
    ("Alert: slow getCart then updateCart", dict(operation="getCart")),
    ("GraphQL: Checkout\nPath: /wallet-express", dict(operation="wallet-express")),
    ("GraphQL: Checkout\nPath: /cart", dict(operation="Checkout")),
    ("Path: /checkout", dict(operation="checkout")),
    ("GraphQL: Checkout\nPath: /cart\nExpress Checkout (Applepay)", dict(operation="ApplePayExpress")),
    ("Service: billing\nvia cart-api", dict(service="cart-api")),
    ("x buy-www.shop.vercel.app/y z", dict(service="buy-www.shop.vercel.app")),
    ("Cart-API and cart-api-canary", dict(service="cart-api")),
    ("[Critical] error in duration [P1]", dict(severity="Critical", alert_type="High Duration")),
    ("[p2] [P5] [Warn]", dict(severity="Warn")),
    ("[P3] Recovered: Stock - ok", dict(status="ACTIVE")),
    ("Issue is resolved", dict(status="ACTIVE")),
    ("All BACK to normal", dict(status="RECOVERED")),
    ("The alert has recovered.", dict(status="RECOVERED")),
    ("Threshold: 1.5\nDuration Threshold: >2s", dict(condition=">2s")),
    ("Threshold:\nnext line", dict(condition="next line")),
    ("Increased: 1.2x", dict(condition="Increased 1.2x")),
    ("took > 5 seconds", dict(condition="> 5 sec")),
    ("in the last 5 minutes", dict(time_window="Last 5")),
    ("Time Window: Last 2 hour\n", dict(time_window="Last 2 hour")),
    ("Count: 10.9", dict(occurrence_count=10)),
    ("Count: 1,234", dict(occurrence_count=1)),
    ("More than 7 log events", dict(occurrence_count=7)),
    ("Count: 1.2.3\nMore than 7 log events", dict(occurrence_count=0)),
    ("Count: .", dict(occurrence_count=0)),
    ("Count: .5", dict(occurrence_count=0)),
    ("Count: 99999999999999999999999", dict(operation="Parse Error", status="UNKNOWN", affected_pages=[])),
    ("Path: /Cart/Items/\n@path:\"/pay/now\"", dict(affected_pages=["cart/items", "pay"], operation="Cart")),
    ("Path: /basket,store-locator", dict(affected_pages=["basket,store-locator"])),
    ("⚠ external mail\n\n[P2] Warn: slow\ncart calls\nAlert Details:", dict(subject="[P2] Warn: slow cart calls")),
    ("** Think before clicking **\nnoise\n[P1] Warn: a b\n\nrest", dict(subject="[P1] Warn: a b")),
    ("Related Logs\n[https://logs.example.com/q?a=1]", dict(related_logs_url="https://logs.example.com/q?a=1")),
    ("http://x Triggered: A - b\n[P1] later", dict(subject="")),
    ("  ** API Profiling notice **\n  [P4] Warn: real  \n  next  \n \t \nafter", dict(subject="[P4] Warn: real next")),
    ("[P2] Warn: a\u2028b\x0cc\n\U0001f6a8 stop", dict(subject="[P2] Warn: a b c")),
    ("note\nWarn] odd\nAlert Details: x", dict(subject="Warn] odd")),
    ("\u26a0 careful [P1] x\nclicking ON LINKS [P2]\n[p3] Recovered: y - z\nhttp://l", dict(subject="[p3] Recovered: y - z")),
    ("Related Logs https://logs.example.com/q", dict(related_logs_url="")),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, text string")
    out = parse_alerts(df, KNOWN).orderBy("id").collect()
    return {r["id"]: r.asDict() for r in out}


@pytest.mark.parametrize("idx", range(len(CASES)))
def test_case(parsed, idx):
    text, expected = CASES[idx]
    got = parsed[idx]
    for field, value in expected.items():
        assert got[field] == value, (text, field, got[field], value)


def test_a_mail_of_many_lines_is_parsed(spark):
    text = "[P1] Warn: slow cart\n" + "frame of a stack trace\n" * 100_000 + "\nGraphQL: loadQuote"
    row = parse_alerts(spark.createDataFrame([(text,)], "text string"), KNOWN).first()
    assert row["operation"] == "loadQuote"
    assert row["subject"].startswith("[P1] Warn: slow cart frame of a stack trace")


def test_many_known_names_keep_their_order(spark):
    names = [f"call{k}" for k in range(3000)]
    df = spark.createDataFrame([("Alert: call2999 then CALL17",), ("Alert\n call5x call6",), ("call7",)], "text string")
    assert [r["operation"] for r in parse_alerts(df, names).select("operation").collect()] == ["CALL17", "call6", "Unknown"]


def test_labels_and_subjects_at_the_edges_of_a_mail(spark):
    # mails made up for this test
    mails = [
        ("Threshold:", "Unknown Threshold", ""),
        ("Threshold: \n \n", "", ""),
        ("Threshold:\n\n >5 \nx", ">5", ""),
        ("[P1] a\u2028b\n\nThreshold: 3", "3", "[P1] a b"),
        ("\n\n[P1] a\r\fhttp://x\n", "Unknown Threshold", "[P1] a"),
    ]
    rows = spark.createDataFrame([(n, mail[0]) for n, mail in enumerate(mails)], "n int, text string")
    got = parse_alerts(rows, []).orderBy("n").select("condition", "subject").collect()
    assert [tuple(row) for row in got] == [mail[1:] for mail in mails]
