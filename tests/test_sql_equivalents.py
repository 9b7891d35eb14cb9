"""Queries compared with the same computation written as SQL and run by DuckDB."""

import os

import duckdb
import pytest

from alertscope.plans import audits, ingest

CASES = [
    ("extract_severity", ingest.extract_severity, ingest.SEVERITY_SQL, ["path", "ingested_at", "severity"]),
    ("classify_alert_type", ingest.classify_alert_type, ingest.ALERT_TYPE_SQL, ["path", "ingested_at", "alert_type"]),
    ("recent_periods", audits.recent_periods, audits.RECENT_PERIODS_SQL,
     ["period_start", "period_end", "operation", "service", "total_count", "trend_direction", "rank"]),
]


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("alert_files", "period_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name,fn,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, name, fn, sql, cols):
    base = os.path.join(data_dir, "sf0.001")
    ours = sorted(tuple(norm(r[c]) for c in cols) for r in fn(spark, base).collect())
    theirs = sorted(tuple(norm(v) for v in row) for row in duck(base, sql))
    assert ours == theirs
