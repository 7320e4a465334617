"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ["load_days", "load_lines", "digit_images", "digit_scores", "mlp_layers", "worker_params"]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def canonical(rows, digits: int = 9):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, tables_dir: str, digits: int = 9) -> None:
    names, expected = duck_rows(sql, tables_dir)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = canonical(got, digits), canonical(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:3]
