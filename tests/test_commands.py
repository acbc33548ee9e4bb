"""Command decisions and the ordered fold on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators import commands as cmd
from encore.sources.schemas import schema

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
FAR = dt.datetime(2027, 1, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def tables(spark, commands, users, sessions, saves=(), published=("s1", "s2")):
    # All ids, tokens and e-mails below are made up for the test.
    c = spark.createDataFrame(commands, schema("commands"))
    u = spark.createDataFrame(users, schema("app_users"))
    s = spark.createDataFrame(sessions, schema("user_sessions"))
    us = spark.createDataFrame(list(saves), schema("user_schedules"))
    ids = spark.createDataFrame([(p,) for p in published], "id string")
    return c, u, s, us, ids


def user(uid, email="a@example.com", verified=True):
    return (uid, "A", email, verified, None, False, None, FAR, FAR)


def session(token, uid, expires=FAR):
    return ("sess-" + token, expires, token, None, None, uid, FAR, FAR)


def save(cid, minutes, token="t1", body='{"scheduleId":"s1"}', email="a@example.com", verified=True):
    return (cid, at(minutes), token, email, verified, "save", None, body)


def unsave(cid, minutes, token="t1", target="s1"):
    return (cid, at(minutes), token, "a@example.com", True, "unsave", target, None)


def erase(cid, minutes, token="t1"):
    return (cid, at(minutes), token, "a@example.com", True, "erase", None, None)


def decide(spark, *args, **kw):
    c, u, s, us, ids = tables(spark, *args, **kw)
    resolved = cmd.resolve_commands(cmd.distinct_commands(c), s, u)
    return cmd.decide(resolved, ids), us


def test_last_unsave_then_first_save_wins(spark):
    commands = [save(1, 1), save(2, 2), unsave(3, 3), save(5, 5), save(4, 4), save(4, 4)]
    decided, saves = decide(spark, commands, [user("u1")], [session("t1", "u1")])
    out = cmd.fold_saves(saves, decided).collect()
    assert [(r.user_id, r.schedule_id, r.created_at.replace(tzinfo=dt.timezone.utc)) for r in out] == [
        ("u1", "s1", at(4))
    ]


def test_outcomes_in_check_order(spark):
    commands = [
        save(1, 1, token=None),
        save(2, 2, token="t2", email="b@example.com", verified=False),
        save(3, 3, body="{"),
        save(4, 4, body="{}"),
        save(5, 5, body='{"scheduleId": 7}'),
        save(6, 6, body='{"scheduleId":" s9 "}'),
        save(7, 7, body='{"scheduleId":" s2 "}'),
        unsave(8, 8, target="  "),
        unsave(9, 9, target=" s1 "),
        save(10, 10, token="expired"),
    ]
    users = [user("u1"), user("u2", "b@example.com", verified=False)]
    sessions = [session("t1", "u1"), session("t2", "u2"), session("expired", "u1", dt.datetime(2026, 1, 1))]
    decided, _ = decide(spark, commands, users, sessions)
    got = {r.command_id: (r.outcome, r.user_id, r.schedule_id) for r in decided.collect()}
    assert got == {
        1: ("unauthorized", None, None),
        2: ("forbidden", "u2", None),
        3: ("invalid_json", "u1", None),
        4: ("invalid_body", "u1", None),
        5: ("invalid_body", "u1", None),
        6: ("not_found", "u1", "s9"),
        7: ("saved", "u1", "s2"),
        8: ("invalid", "u1", None),
        9: ("removed", "u1", "s1"),
        10: ("unauthorized", None, None),
    }


def test_verified_gate(spark):
    users = [user("u1", "a@example.com", verified=False), user("u2", "b@example.com", verified=True)]
    sessions = [session("t1", "u1"), session("t2", "u2"), session("t3", "u1")]
    commands = [
        save(1, 1, token="t1", verified=False),  # session and stored flags false: deny
        save(2, 2, token="t2", email="b@example.com", verified=False),  # stored flag true: allow
        save(3, 3, token="t3", email="", verified=False),  # no e-mail on the session: allow
    ]
    decided, _ = decide(spark, commands, users, sessions)
    assert {r.command_id: r.outcome for r in decided.collect()} == {1: "forbidden", 2: "saved", 3: "saved"}


def test_erase_cuts_later_commands_and_purges(spark):
    saves = [("u1", "s2", at(0))]
    commands = [save(1, 1), erase(2, 2), save(3, 3), erase(4, 4)]
    decided, stored = decide(spark, commands, [user("u1")], [session("t1", "u1")], saves)
    got = {r.command_id: r.outcome for r in decided.collect()}
    assert got == {1: "saved", 2: "deleted", 3: "unauthorized", 4: "unauthorized"}
    assert cmd.fold_saves(stored, decided).count() == 0
    erased = cmd.erased_users(decided)
    u = cmd.tombstone(stored.sparkSession.createDataFrame([user("u1")], schema("app_users")), erased).first()
    assert (u.name, u.email, u.email_verified, u.phone_number) == (
        "Deleted User", "deleted+u1@example.invalid", False, None,
    )


def test_erase_of_tombstoned_and_missing_users(spark):
    users = [user("u1", "deleted+u1@example.invalid", verified=False)]
    sessions = [session("t1", "u1"), session("t9", "ghost")]
    decided, _ = decide(spark, [erase(1, 1), erase(2, 2, token="t9")], users, sessions)
    assert {r.command_id: r.outcome for r in decided.collect()} == {1: "already_deleted", 2: "not_found"}


def test_repeated_command_ids_count_once(spark):
    commands = [save(1, 1), save(1, 1)]
    decided, _ = decide(spark, commands, [user("u1")], [session("t1", "u1")])
    assert decided.where(F.col("command_id") == 1).count() == 1
