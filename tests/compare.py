"""Multiset comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ("revenue_lines", "tax_statistics", "tax_forms", "entity_status", "municipal_census")


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
    return value


def as_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(normalise(v, places) for v in row) for row in rows)


def assert_same_rows(spark_df, raw_dir: str, sql: str, places: int = 6, drop: tuple[str, ...] = ()) -> None:
    cols, expected = duckdb_rows(raw_dir, sql)
    keep = [c for c in spark_df.columns if c not in drop]
    assert [c.upper() for c in keep] == [c.upper() for c in cols if c not in drop], (keep, cols)
    got = [tuple(r[c] for c in keep) for r in spark_df.select(*keep).collect()]
    idx = [i for i, c in enumerate(cols) if c not in drop]
    exp = [tuple(r[i] for i in idx) for r in expected]
    a, b = as_multiset(got, places), as_multiset(exp, places)
    missing, extra = b - a, a - b
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
