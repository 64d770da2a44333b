"""Compare a Spark job with its DuckDB reference SQL over the same Parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ["application_info", "default_flg", "application_lines", "score_requests", "form_answers", "request_outcomes",
          "documents"]


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v) + 0.0
    return v


def _sortable(x):
    if isinstance(x, float):
        return float(f"{x:.6g}")
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x) if x is not None else 0) for x in row)


def _same(g, w):
    if isinstance(g, float) and isinstance(w, (float, int)) and not isinstance(w, bool):
        return math.isclose(g, float(w), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(g, int) and isinstance(w, float):
        return math.isclose(float(g), w, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(g, tuple) and isinstance(w, tuple):
        return len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w))
    return g == w


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches(df, base_dir: str, sql: str):
    cols, expected = duck(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalised(df.collect())
    want = normalised(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert _same(g, w), (g, w)


def plan(df) -> str:
    """The physical plan of a DataFrame, with the columns that each scan reads."""
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
