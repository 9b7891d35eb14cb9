"""Storms, service trend and incidents on small rows made up for the tests, and their totals on whole tables."""

import os
from datetime import timedelta

from helpers import utc
from pyspark.sql import functions as F

from alertscope.operators.alerts import with_calendar_period
from alertscope.operators.incidents import alert_storms, incidents
from alertscope.plans import incidents as jobs
from alertscope.plans.catalog import AlertInputs

SCHEMA = "operation string, service string, status string, alert_timestamp timestamp, file_name string"


def alerts(spark, rows):
    return spark.createDataFrame([(*r, f"f{k:04}") for k, r in enumerate(rows)], SCHEMA)


def test_storms_stand_out_from_the_median_hour(spark):
    start = utc("2025-11-01 00:00")
    counts = {
        "steady": [30, 30, 30, 30],  # always loud: never a storm
        "burst": [1, 1, 7, 40],  # median 4: 40 is above 20
        "rare": [0, 0, 6, 0],  # median 0: 6 is more than 5 above
        "small": [0, 5, 0, 0],  # only 5 above
        None: [0, 0, 0, 9],
    }
    rows = [(name, "s", "ACTIVE", start + timedelta(hours=h)) for name, per in counts.items() for h, n in enumerate(per) for _ in range(n)]
    found = alert_storms(with_calendar_period(alerts(spark, rows), "1h")).collect()
    assert {(r["operation"], r["period_start"].hour, r["alert_count"], r["usual_count"]) for r in found} == {
        ("burst", 3, 40, 4.0), ("rare", 2, 6, 0.0)
    }
    assert alert_storms(with_calendar_period(alerts(spark, []), "1h")).count() == 0


def test_incidents_open_at_an_alert_and_close_at_recovery(spark):
    def at(hour, minute=0):
        return utc("2025-11-01 00:00") + timedelta(hours=hour, minutes=minute)

    rows = [
        ("a", "s", "RECOVERED", at(0)),  # nothing is open
        ("a", "s", "ACTIVE", at(0, 5)),
        ("a", "s", "ACTIVE", at(30)),  # silence closes nothing
        ("a", "s", "RECOVERED", at(30)),  # same second, later file name
        ("a", "s", "RECOVERED", at(31)),
        ("a", "s", None, at(31)),  # no status counts as active
        ("a", "t", "ACTIVE", at(1)),
        ("a", "t", "RECOVERED", at(1, 1)),
        (None, "s", "ACTIVE", at(2)),
    ]
    found = {tuple(r) for r in incidents(alerts(spark, rows)).collect()}
    assert found == {
        ("a", "s", "f0001", at(0, 5), at(30), 29 * 3600 + 3300, 2),
        ("a", "s", "f0005", at(31), None, None, 1),
        ("a", "t", "f0006", at(1), at(1, 1), 60, 1),
        (None, "s", "f0008", at(2), None, None, 1),
    }
    assert incidents(alerts(spark, [])).count() == 0


def test_every_active_alert_counts_once(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    active = AlertInputs(spark, base).active("1d")
    assert jobs.incident_durations(spark, base).agg(F.sum("alerts")).first()[0] == active.count()
    counted, last = {}, {}
    for r in active.select("period_start", "service", "operation").collect():
        counted.setdefault((r["period_start"], r["service"]), []).append(r["operation"])
    rows = {(r["period_start"], r["service"]): r for r in jobs.service_trend(spark, base).collect()}
    assert rows.keys() == counted.keys()
    for key in sorted(counted):
        total, before = len(counted[key]), last.get(key[1], 0)
        change = total - before
        word = "NEW" if not before else "IMPROVING" if change < -5 else "DEGRADING" if change > 5 else "STABLE"
        r = rows[key]
        assert (r["total_count"], r["operations"], r["previous_count"]) == (total, len(set(counted[key])), before)
        assert (r["trend_delta"], r["trend_direction"]) == (change if before else 0, word)
        last[key[1]] = total
