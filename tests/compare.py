"""Compare a Spark result with a DuckDB query over the same tables."""

import datetime
import decimal
import os

import duckdb

TABLES = ["speedtest_docs", "iperf_legs", "ping_captures", "transfer_chunks", "csv_archive",
          "speedtest_store", "iperf_store"]


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    result = con.sql(sql).to_arrow_table()
    return result.column_names, [tuple(r.values()) for r in result.to_pylist()]


def _norm_value(v):
    """Values as both engines show them. NaN stays apart from null."""
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        return "NaN" if v != v else round(float(v) + 1e-9, 6)
    if isinstance(v, datetime.datetime):
        return (v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v).isoformat()
    return v.isoformat() if isinstance(v, datetime.date) else v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(map(_norm_value, row)) for row in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, tables_dir: str):
    columns, want = duck(sql, tables_dir)
    assert df.columns == columns
    got, want = normalise(df.collect()), normalise(want)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want, strict=True):
        assert g == w, (g, w)
