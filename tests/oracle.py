"""Run reference SQL in DuckDB over the feeds and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

FEEDS = ["student_feed", "dorm_feed", "room_feed", "staff_feed", "housing_events"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.quantize(decimal.Decimal("0.01"))))
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        return ("date", v.date())
    return ("val", v)


def compare(spark_df, folder: str, sql: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark frame and the SQL result (empty when equal)."""
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    actual = [tuple(r) for r in spark_df.collect()]
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if ordered:
        if a != e:
            problems.append("row order or values differ")
    ca, ce = Counter(a), Counter(e)
    if ca != ce:
        extra = list((ca - ce).elements())[:5]
        missing = list((ce - ca).elements())[:5]
        problems.append(f"rows differ: {len(actual)} vs {len(expected)}; "
                        f"only in Spark {extra}; only in SQL {missing}")
    return problems
