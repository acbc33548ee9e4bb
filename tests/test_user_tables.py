"""What the command jobs write: saved sets, users, sessions and accounts."""

import os

import pytest
from pyspark.sql import functions as F

from encore.plans import users
from encore.sources.versions import read_published
from tests.helpers import spark_rows

STATE = ("user_schedules", "app_users", "user_sessions", "accounts")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def published(spark, root):
    return {t: spark_rows(read_published(spark, str(root), t)) for t in STATE}


def test_months_end_where_the_whole_log_ends(spark, small, tmp_path):
    users.apply_user_commands(spark, small, str(tmp_path / "whole"))
    whole = published(spark, tmp_path / "whole")
    months = spark_rows(users.apply_monthly_commands(spark, small, str(tmp_path / "monthly")))
    assert published(spark, tmp_path / "monthly") == whole
    assert len(months) > 2 and months[-1][2:4] == (len(whole["user_schedules"]), len(whole["user_sessions"]))
    commands = spark.read.parquet(f"{small}/commands.parquet").select("command_id").distinct().count()
    assert sum(m[1] for m in months) == commands
    # Again into the same place: it starts from the given tables, not from its last result.
    assert spark_rows(users.apply_monthly_commands(spark, small, str(tmp_path / "monthly"))) == months
    assert published(spark, tmp_path / "monthly") == whole


def test_erasure_purges_saves_sessions_and_accounts(spark, small, tmp_path):
    done = users.erase_accounts(spark, small, str(tmp_path)).where(F.col("outcome").isin("deleted", "already_deleted"))
    gone = {r.user_id for r in done.collect()}
    assert gone
    for table in ("user_schedules", "user_sessions", "accounts"):
        given = spark_rows(spark.read.parquet(f"{small}/{table}.parquet"))
        owner = spark.read.parquet(f"{small}/{table}.parquet").columns.index("user_id")
        assert spark_rows(read_published(spark, str(tmp_path), table)) == [r for r in given if r[owner] not in gone]
    names = {r.id: r.name for r in read_published(spark, str(tmp_path), "app_users").collect()}
    assert all(names.get(u, "Deleted User") == "Deleted User" for u in gone)


def test_unsaved_pairs_are_gone(spark, small, tmp_path):
    done = users.unsave_schedules(spark, small, str(tmp_path)).where("outcome = 'removed'")
    removed = {(r.user_id, r.schedule_id) for r in done.collect()}
    given = {(r.user_id, r.schedule_id) for r in spark.read.parquet(f"{small}/user_schedules.parquet").collect()}
    left = {(r.user_id, r.schedule_id) for r in read_published(spark, str(tmp_path), "user_schedules").collect()}
    assert removed & given and left == given - removed


def test_logs_lose_what_identifies_erased_users(spark, small, tmp_path):
    cleared = {(r.log, r.row_id): r.cleared for r in users.erase_from_logs(spark, small, str(tmp_path)).collect()}
    gone = {r.id for r in read_published(spark, str(tmp_path), "app_users").collect() if r.email.endswith("@example.invalid")}
    tokens = {r.token for r in spark.read.parquet(f"{small}/user_sessions.parquet").collect() if r.user_id in gone}
    emails = {r.email for r in spark.read.parquet(f"{small}/app_users.parquet").collect() if r.id in gone}
    expected = {}
    for log, columns in users.IDENTIFYING.items():
        given = spark.read.parquet(f"{small}/{log}.parquet")
        after = []
        for row in given.collect():
            theirs = row.session_token in tokens or log == "commands" and row.session_email in emails
            if theirs:
                expected[log, row[0]] = sum(row[c] is not None for c in columns)
            after.append(tuple(None if theirs and c in columns else row[c] for c in given.columns))
        assert sorted(after, key=repr) == sorted(map(tuple, read_published(spark, str(tmp_path), log).collect()), key=repr)
    assert cleared == expected and {log for log, _ in expected} == set(users.IDENTIFYING)


def test_personal_data_holds_everything_but_secrets(spark, small, tmp_path):
    people = {r.id: r for r in users.personal_data_export(spark, small, str(tmp_path)).collect()}
    given = {t: spark.read.parquet(f"{small}/{t}.parquet").collect() for t in ("app_users", *STATE)}
    titles = {r.id: r.title for r in spark.read.parquet(f"{small}/schedules.parquet").collect()}
    assert people.keys() == {r.id for r in given["app_users"]}
    for user in given["app_users"]:
        found = people[user.id]
        assert tuple(found)[:9] == tuple(user)
        mine = {t: [r for r in given[t] if r.user_id == user.id] for t in ("user_schedules", "user_sessions", "accounts")}
        assert [tuple(s) for s in found.saved_sets] == [
            (r.schedule_id, titles.get(r.schedule_id), r.created_at)
            for r in sorted(mine["user_schedules"], key=lambda r: (r.created_at, r.schedule_id))
        ]
        assert [tuple(s) for s in found.sessions] == [
            (r.created_at, r.expires_at, r.ip_address, r.user_agent)
            for r in sorted(mine["user_sessions"], key=lambda r: (r.created_at, r.id))
        ]
        assert [tuple(a) for a in found.accounts] == [
            (r.provider_id, r.account_id, r.scope, r.created_at) for r in sorted(mine["accounts"], key=lambda r: (r.created_at, r.id))
        ]
    documents = spark.read.text(f"{tmp_path}/documents/*").collect()
    secrets = [r.token for r in given["user_sessions"]] + [r.password for r in given["accounts"] if r.password]
    assert len(documents) == len(people) and not any(s in d.value for d in documents for s in secrets)
