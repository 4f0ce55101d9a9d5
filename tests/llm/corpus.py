"""Reference SQL over the tables of language-model jobs."""

from __future__ import annotations

import duckdb

from tests.compare import rows_match

TABLES = ("documents", "labels", "benchmark")


def check_sql(df, sql: str, folder: str) -> None:
    """Assert that ``df`` has the columns and rows that DuckDB gives for ``sql``."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    same, difference = rows_match(df.collect(), result.fetchall())
    assert same, difference
