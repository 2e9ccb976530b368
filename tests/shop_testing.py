"""Helpers shared by the tests: data folders, DuckDB views over the same
Parquet tables, and a row-by-row comparison of results."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from storemart import jobs
from storemart.oracles import SQL_MODELS
from storemart.session import new_work_dir

SHOP_TABLES = ("categories", "suppliers", "products", "customers", "shop_orders", "order_items",
               "payments", "inventory", "reviews", "order_events", "payment_methods",
               "order_statuses")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    """A data set under TEST_DATA_DIR: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(data_root(), name)


def duck_for(path: str, spark) -> duckdb.DuckDBPyConnection:
    """Views of the raw tables and of the models that reports are stated over."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    models = new_work_dir(spark, "models")
    for name in SQL_MODELS:
        getattr(jobs, name)(spark, path).write.parquet(f"{models}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{models}/{name}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat() == b.isoformat()
    return a == b


def compare(spark_df, con, sql: str, key: list[str], rel: float = 1e-9) -> int:
    """Assert that the Spark result equals the SQL result, row by row on
    ``key`` and column by column.  Returns the number of rows."""
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    idx = [names.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[i]) for i in idx)
            k = tuple(x.isoformat() if hasattr(x, "isoformat") else x for x in k)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    e, g = keyed(expected), keyed([tuple(r) for r in got])
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    assert set(g) == set(e), (sorted(set(g) - set(e), key=str)[:5],
                              sorted(set(e) - set(g), key=str)[:5])
    for k, row in e.items():
        for i, name in enumerate(names):
            assert _same(g[k][i], row[i], rel), (name, k, g[k][i], row[i])
    return len(e)
