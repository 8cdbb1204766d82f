"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["dns_lines", "target_watchlist", "chat_lines", "game_log_lines", "schema_registry",
          "bucket_map"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, duck: list[tuple]) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in duck)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, f"spark only: {only_a}\nduckdb only: {only_b}\nsizes {sum(a.values())} vs {sum(b.values())}"
