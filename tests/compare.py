"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "shop_addresses", "shop_orders", "shop_lines", "dc_lines", "fx_rates", "gbp_rates", "shop_listings", "bird_strikes", "staff_roster",
    "lineitem", "orders", "part", "customer", "nation",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("float", v)
    if isinstance(v, int):
        return ("dec", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    return v


def _exact_key(row):
    return tuple(("float",) if isinstance(x, tuple) and x and x[0] == "float" else x for x in row)


def _floats(row):
    return [x[1] for x in row if isinstance(x, tuple) and x and x[0] == "float"]


def _close(a: float, b: float, rel: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def normalize_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    """Rows must agree as multisets; floats compare with a relative tolerance."""
    left = normalize_rows(spark_rows)
    right = normalize_rows(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    lk = Counter(_exact_key(r) for r in left)
    rk = Counter(_exact_key(r) for r in right)
    if lk != rk:
        only_l = list((lk - rk).elements())[:5]
        only_r = list((rk - lk).elements())[:5]
        raise AssertionError(f"rows differ\nspark only: {only_l}\nduckdb only: {only_r}")
    by_key_l: dict = {}
    by_key_r: dict = {}
    for r in left:
        by_key_l.setdefault(_exact_key(r), []).append(_floats(r))
    for r in right:
        by_key_r.setdefault(_exact_key(r), []).append(_floats(r))
    for k, fl in by_key_l.items():
        fr = by_key_r[k]
        fl = sorted(fl, key=lambda x: [v if v is not None else -math.inf for v in x])
        fr = sorted(fr, key=lambda x: [v if v is not None else -math.inf for v in x])
        for a, b in zip(fl, fr):
            for x, y in zip(a, b):
                assert _close(x, y, rel), f"float mismatch for {k}: {a} vs {b}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()
