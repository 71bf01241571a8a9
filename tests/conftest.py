import os
import sys

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA, "sf0.01")
ODD = os.path.join(DATA, "odd")
BASES = [SF] + ([ODD] if os.path.isdir(ODD) else [])
TABLES = ["inbox_files", "text_batches", "doc_records", "render_requests", "api_attempts",
          "type_routes", "allowed_extensions"]


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def norm(v):
    from decimal import Decimal
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(df_or_list):
    data = df_or_list.collect() if hasattr(df_or_list, "collect") else df_or_list
    return sorted((norm(tuple(r)) for r in data), key=repr)


def assert_matches_sql(df, base: str, sql: str):
    got = rows(df)
    want = rows(duck(base).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
