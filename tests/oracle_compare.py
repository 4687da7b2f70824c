"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("game_records", "chess_games", "chess_moves")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float | decimal.Decimal):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict().items()))
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def compare(spark_df, folder: str, sql: str, digits: int = 6) -> tuple[bool, str]:
    cols, drows = duck_rows(folder, sql)
    srows = spark_df.collect()
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return False, f"columns differ: spark {scols} duckdb {cols}"
    a, b = multiset(srows, digits), multiset(drows, digits)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"spark {len(srows)} rows, duckdb {len(drows)}; only spark {only_s}; only duckdb {only_d}"
