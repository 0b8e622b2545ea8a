"""DuckDB connections with the Parquet tables of a root folder as views."""

from __future__ import annotations

import duckdb

TABLES = ["topic_records", "file_lines", "checkpoints", "commit_log", "offset_lines",
          "stored_words", "topics"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con
