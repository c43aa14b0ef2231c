"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("list", tuple(norm(x) for x in v))
    return ("v", v)


def spark_rows(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _convert(x, typ):
    """Turn DuckDB values into Spark's shapes: structs become tuples, maps dicts."""
    if x is None:
        return None
    t = str(typ)
    if t.endswith("[]"):
        return [_convert(e, t[:-2]) for e in x]
    if t.startswith("MAP"):
        if isinstance(x, dict) and set(x) == {"key", "value"} and isinstance(x["key"], list):
            return dict(zip(x["key"], x["value"]))
        return dict(x)
    if t.startswith("STRUCT") and isinstance(x, dict):
        return tuple(x.values())
    return x


def duck_rows(con, sql: str) -> list:
    rel = con.sql(sql)
    types = rel.types
    out = []
    for r in rel.fetchall():
        out.append(tuple(norm(_convert(x, t)) for x, t in zip(r, types)))
    return sorted(out, key=repr)


def _coarse(v):
    """The value with floats dropped, to line rows up before a tolerant check."""
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", round(v[1], 3))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a and b and a[0] == "f" == b[0]:
        return math.isclose(a[1], b[1], rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str, label: str = "") -> int:
    got = sorted(spark_rows(df), key=lambda r: repr(_coarse(r)))
    want = sorted(duck_rows(con, sql), key=lambda r: repr(_coarse(r)))
    if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
        gs, ws = set(got), set(want)
        only_spark = [r for r in got if r not in ws][:5]
        only_duck = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{label}: spark {len(got)} rows, duckdb {len(want)} rows\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
    return len(got)
