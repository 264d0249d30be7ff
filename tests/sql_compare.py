"""Runs reference SQL in DuckDB and compares its rows with Spark's."""

import os

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]

TABLES = ["shop_customer", "postal_address", "customer_attribute", "shop_order", "order_line",
          "product", "product_link", "change_log", "subscription", "change_event", "audit_entry",
          "audit_column", "shop_record", "crm_event", "membership_log", "list_page"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """Comparable form of a cell: decimals and floats as rounded text, time zones dropped."""
    import datetime as dt
    import decimal
    if isinstance(value, (decimal.Decimal, float)):
        return f"{float(value):.4f}"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def rows_of_spark(df, columns):
    return sorted((tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normalize(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(spark_df, con, sql):
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"first differences: {diff[:3]}"
