"""Running reference SQL in DuckDB and comparing it with a Spark result as a multiset."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["rs_records", "genotype_records", "populations", "genome_lines", "variant_rows", "hgvs_names",
          "merge_history", "position_lines", "maf_updates"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def diff_report(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(sql_rows)
    only_a = [r for r in a if r not in set(b)][:limit]
    only_b = [r for r in b if r not in set(a)][:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
