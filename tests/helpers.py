import datetime as dt
import math
import os

import duckdb

from encore.sources.schemas import schema


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duckdb_rows(tables_dir, sql, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    rel = con.sql(sql)
    if columns:
        rel = rel.select(*columns)
    return rows_of(rel.fetchall())


def spark_rows(df):
    return rows_of(df.collect())


def write_tables(spark, folder, **tables):
    """Small tables from rows as dictionaries; columns that a row doesn't name are null."""
    for name, rows in tables.items():
        declared = schema(name)
        values = [tuple(row.get(c) for c in declared.names) for row in rows]
        spark.createDataFrame(values, declared).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
