"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import math

import duckdb

TABLES = ["reading_lines", "reading_messages", "gateway_readings", "text_lines", "sensor_reading"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(df, con, sql):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
    return got, exp
