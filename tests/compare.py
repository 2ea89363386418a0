"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = (
    "article_lines", "link_lines", "rank_sources", "stations", "tracks", "origin_stations",
    "members", "member_links", "part", "lineitem",
)


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple((k, norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x, digits)) for k, x in v.asDict(recursive=False).items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_equal(spark_rows, duck_rows, ordered=False, digits=6):
    a = [norm(tuple(r), digits) for r in spark_rows]
    b = [norm(tuple(r), digits) for r in duck_rows]
    if not ordered:
        a = sorted(a, key=key)
        b = sorted(b, key=key)
    if a != b:
        diff_a = [x for x in a if x not in b][:5]
        diff_b = [x for x in b if x not in a][:5]
        return False, f"{len(a)} vs {len(b)} rows; only spark: {diff_a}; only duckdb: {diff_b}"
    return True, ""
