"""Rebuilding the alerts table from kept mails, on made-up mails."""

from alertscope.plans.recovery import rebuild_alerts
from tests.helpers import utc

LISTING = "path string, content binary, ingested_at timestamp"


def mail(path, at, text):
    return f"/landing/alerts/{path}", text, utc(at)


def test_the_latest_kept_version_of_every_mail_comes_back(spark, tmp_path):
    alert = b"Operation: Search\r\nStatus: ACTIVE\r\n"
    listing = spark.createDataFrame(
        [
            mail("a.txt", "2031-05-01 10:05", alert),
            mail("archive/a.txt", "2031-05-01 10:05", b"older folder"),
            mail("archive/b.txt", "2031-05-02 09:00", alert),
            mail("failed/b.txt", "2031-05-01 09:00", b"earlier"),
            mail("failed/c.txt", "2031-05-01 08:00", b"nothing to see \xff"),
            mail("failed/deep/d.txt", "2031-05-01 08:00", alert),
            mail("e.TXT", "2031-05-01 08:00", alert),
        ],
        LISTING,
    )
    for _ in range(2):  # a rerun gives the same table
        found = {r["file_name"]: r for r in rebuild_alerts(listing, ["Search"], str(tmp_path)).collect()}
        assert {n: (r["origin"], r["alert_timestamp"]) for n, r in found.items()} == {
            "a.txt": ("inbox", utc("2031-05-01 10:05")),
            "b.txt": ("archive", utc("2031-05-02 09:00")),
            "c.txt": ("failed", utc("2031-05-01 08:00")),
        }
    assert found["a.txt"]["operation"] == "Search" and found["c.txt"]["vague"]
    audit = spark.read.parquet(str(tmp_path / "name_audit")).first()
    assert audit["files"] == 3 and audit["vague_files"] == sum(r["vague"] for r in found.values())
    report = spark.read.parquet(str(tmp_path / "report")).collect()
    assert len(report) == 1 and report[0]["total"] == 3
    assert (report[0]["period_start"], report[0]["period_end"]) == (utc("2031-05-01 08:00"), utc("2031-05-02 10:00"))


def test_an_empty_folder_gives_an_empty_table(spark, tmp_path):
    assert rebuild_alerts(spark.createDataFrame([], LISTING), [], str(tmp_path)).count() == 0
    assert spark.read.parquet(str(tmp_path / "report")).count() == 0
