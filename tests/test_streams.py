"""Streams that are interrupted, restarted and given very late rows equal their batch jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from encore.plans.logs import ingest_request_log, rate_limit_windows
from encore.plans.users import apply_user_commands
from encore.sources.versions import read_published
from encore.streaming import request_stream
from encore.streaming.commands_stream import (
    apply_user_commands_stream,
    current_state,
    run_command_stream,
    stored_effects,
)
from encore.streaming.request_stream import final_breaches, rate_limit_stream, request_log_stream_ingest
from tests.helpers import spark_rows, write_tables


@pytest.mark.parametrize(
    "table, stream, batch",
    [
        ("request_log", request_log_stream_ingest, ingest_request_log),
        ("request_log", rate_limit_stream, rate_limit_windows),
        ("commands", apply_user_commands_stream, apply_user_commands),
    ],
)
def test_interrupted_stream_equals_batch(spark, data_root, tmp_path, monkeypatch, table, stream, batch):
    tables = os.path.join(data_root, "sf0.001")
    arrivals, root = str(tmp_path / "arrivals"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{tables}/{table}.parquet")
    middle = rows.agg(F.percentile_approx("ts", 0.5)).first()[0]

    # The later half of the time span arrives first, so the other half is weeks late.
    rows.where(F.col("ts") > middle).write.parquet(f"{arrivals}/a")
    with monkeypatch.context() as broken:
        broken.setattr(request_stream, "commit", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            stream(spark, tables, f"{arrivals}/*", root)
    first = spark_rows(stream(spark, tables, f"{arrivals}/*", root))
    assert spark_rows(stream(spark, tables, f"{arrivals}/*", root)) == first

    # Some rows of the first half are delivered again.
    rows.where((F.col("ts") <= middle) | (F.crc32(F.col("ts").cast("string")) % 5 == 0)).write.parquet(f"{arrivals}/b")
    found = stream(spark, tables, f"{arrivals}/*", root)
    expected = batch(spark, tables)
    assert spark_rows(found.select(*expected.columns)) == spark_rows(expected)
    assert first != spark_rows(found)


def test_erases_reach_users_and_sessions(spark, data_root, tmp_path):
    tables, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    apply_user_commands_stream(spark, tables, out_root=root)
    state = current_state(spark, tables, root)
    gone = spark.read.parquet(f"{root}/effects").where("action = 'erase'").select("user_id").distinct()
    assert gone.count() > 0
    assert state["user_sessions"].join(gone, "user_id", "left_semi").count() == 0
    left = state["app_users"].join(gone, F.col("id") == gone["user_id"], "left_semi")
    assert left.where("email not like 'deleted+%'").count() == 0


@pytest.mark.parametrize("merge_every", [2, 3])
def test_merged_effects_give_the_same_state(spark, data_root, tmp_path, merge_every):
    tables, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{tables}/commands.parquet")
    # Five files in random order of time; every seventh command is delivered in two of them.
    part = F.pmod(F.xxhash64("command_id"), F.lit(5))
    again = rows.where(F.col("command_id") % 7 == 0).withColumn("part", F.pmod(part + 2, F.lit(5)))
    parts = rows.withColumn("part", part).unionByName(again)
    for i in range(5):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
    run_command_stream(spark, f"{tmp_path}/in/*", tables, root, max_files_per_trigger=1, merge_every=merge_every)

    effects = stored_effects(spark, root, merge_every)
    assert 0 < effects.count() < spark.read.parquet(f"{root}/effects").count()
    expected = apply_user_commands(spark, tables, out_root=str(tmp_path / "batch"))
    found = current_state(spark, tables, root, merge_every)
    assert spark_rows(found["user_schedules"].select(*expected.columns)) == spark_rows(expected)
    for table in ("app_users", "user_sessions"):
        batch = read_published(spark, str(tmp_path / "batch"), table)
        assert spark_rows(found[table].select(*batch.columns)) == spark_rows(batch)


def test_a_window_is_reported_as_final_once_it_is_closed(spark, tmp_path):
    # Made-up requests: 21 in one minute, then one three days later, then a very late one for that minute.
    start = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    files = [
        [dict(request_id=i, ts=start, edge_ip="1.1.1.1") for i in range(21)],
        [dict(request_id=30, ts=start + dt.timedelta(days=3), edge_ip="2.2.2.2")],
        [dict(request_id=31, ts=start, edge_ip="1.1.1.1")],
    ]
    reported = []
    for n, rows in enumerate(files):
        write_tables(spark, tmp_path / "in" / str(n), request_log=rows)
        rate_limit_stream(spark, "", f"{tmp_path}/in/*/request_log.parquet", str(tmp_path / "out"))
        reported.append(sorted((r.batch_id, r.requests) for r in final_breaches(spark, str(tmp_path / "out")).collect()))
    assert reported == [[], [(1, 21)], [(1, 21), (2, 22)]]
