"""Comparing a Spark result with reference SQL in DuckDB over the same raw tables."""

import os
import tempfile

import duckdb

RAW = ("stat_polls", "curve_polls", "stat_files", "curve_files", "visitor_records", "feed_pages")


def duckdb_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def differences(df, sql: str, folder: str, ignore=("ingested_at",)) -> tuple[int, int, int, int]:
    """(spark rows, reference rows, rows only in spark, rows only in reference); doubles rounded to 9 places."""
    con = duckdb_over(folder)
    path = os.path.join(tempfile.mkdtemp(prefix="vidpulse-ref-"), "out")
    df.write.parquet(path)
    types = {r[0]: r[1] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}/*.parquet'").fetchall()}
    cols = [c for c in df.columns if c not in ignore]

    def norm(c):
        if types[c] == "DOUBLE":
            return f"round({c}, 9) AS {c}"
        if "TIMESTAMP" in types[c]:
            return f"CAST({c} AS TIMESTAMP) AS {c}"
        return c

    sel = ", ".join(norm(c) for c in cols)
    a = f"SELECT {sel} FROM '{path}/*.parquet'"
    b = f"SELECT {sel} FROM ({sql})"
    count = lambda q: con.execute(f"SELECT count(*) FROM ({q})").fetchone()[0]
    return count(a), count(b), count(f"({a}) EXCEPT ALL ({b})"), count(f"({b}) EXCEPT ALL ({a})")
