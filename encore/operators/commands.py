"""Decisions on user write commands: save, unsave and erase.

Each command passes its checks in order and gets the first failing outcome:

* save: ``unauthorized`` (no live session), ``forbidden`` (unverified),
  ``invalid_json``, ``invalid_body`` (no usable ``scheduleId``), ``not_found``
  (no published set with that id), else ``saved``;
* unsave: ``unauthorized``, ``forbidden``, ``invalid`` (blank id), else ``removed``;
* erase: ``unauthorized``, ``not_found`` (no user row), ``already_deleted``
  (tombstoned e-mail), else ``deleted``.

Commands take effect in order of ``(ts, command_id)``. Saves and unsaves only
touch their own (user, set) pair; an erase removes all of a user's sessions,
so from the first effective erase on, that user's commands no longer resolve.
That makes the whole fold expressible per pair and per user, with windows
over those keys instead of a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.contacts import TOMBSTONE_NAME, is_tombstoned, tombstone_email
from encore.functions.json_body import INVALID_BODY, INVALID_JSON, body_state, string_field
from encore.functions.text import blank_to_null
from encore.operators.sessions import attach_session_user, own_key

SAVE, UNSAVE, ERASE = "save", "unsave", "erase"
SCHEDULE_KEY = "scheduleId"


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per ``command_id`` (repeated deliveries are identical rows)."""
    return commands.dropDuplicates(["command_id"])


def parse_commands(commands: DataFrame) -> DataFrame:
    """Add ``schedule_id`` (the command's target) and ``body_state`` (saves only)."""
    action = F.col("action")
    target = (
        F.when(action == SAVE, string_field("body", SCHEDULE_KEY))
        .when(action == UNSAVE, blank_to_null("path_param"))
    )
    state = F.when(action == SAVE, body_state("body", SCHEDULE_KEY))
    return commands.withColumn("schedule_id", target).withColumn("body_state", state)


def resolve_commands(commands: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Parsed commands with the session's ``user_id`` and the stored user's flags."""
    parsed = attach_session_user(parse_commands(commands), sessions)
    stored = users.select(
        F.col("id").alias("_uid"),
        F.lit(True).alias("_user_exists"),
        F.col("email_verified").alias("_user_verified"),
        is_tombstoned("email").alias("_user_tombstoned"),
    )
    out = parsed.join(stored, own_key("user_id", "command_id") == stored["_uid"], "left").drop("_uid")
    return out.fillna(False, subset=["_user_exists", "_user_verified", "_user_tombstoned"])


def _order() -> list:
    return [F.col("ts"), F.col("command_id")]


def first_erase(resolved: DataFrame) -> DataFrame:
    """Per user, ``(ts, command_id)`` of the first erase that takes effect."""
    effective = resolved.where(
        (F.col("action") == ERASE) & F.col("user_id").isNotNull() & F.col("_user_exists")
    )
    return effective.groupBy(F.col("user_id").alias("_cut_user")).agg(
        F.min(F.struct(*_order())).alias("_cut")
    )


def decide(resolved: DataFrame, published_ids: DataFrame) -> DataFrame:
    """Outcome of every resolved command, in the order the commands take effect.

    Returns ``command_id, ts, action, user_id, schedule_id, outcome``; user_id
    is null for unauthorized commands and schedule_id is kept only where the
    outcome names a target (saved, not_found, removed).
    """
    cuts = first_erase(resolved)
    with_cut = resolved.join(cuts, own_key("user_id", "command_id") == cuts["_cut_user"], "left").drop("_cut_user")
    after_cut = F.col("_cut").isNotNull() & (F.struct(*_order()) > F.col("_cut"))
    user = F.when(~after_cut, F.col("user_id"))

    targets = published_ids.select(F.col("id").alias("_target"), F.lit(True).alias("_published")).dropDuplicates(
        ["_target"]
    )
    with_target = with_cut.join(targets, own_key("schedule_id", "command_id") == targets["_target"], "left").drop("_target")

    action = F.col("action")
    verified = (
        F.col("session_email").isNull()
        | (F.col("session_email") == "")
        | F.coalesce(F.col("session_email_verified"), F.lit(False))
        | F.col("_user_verified")
    )
    unauthorized = user.isNull()
    outcome = (
        F.when(unauthorized, F.lit("unauthorized"))
        .when((action == ERASE) & ~F.col("_user_exists"), F.lit("not_found"))
        .when((action == ERASE) & F.col("_user_tombstoned"), F.lit("already_deleted"))
        .when(action == ERASE, F.lit("deleted"))
        .when(~verified, F.lit("forbidden"))
        .when((action == SAVE) & (F.col("body_state") == INVALID_JSON), F.lit(INVALID_JSON))
        .when((action == SAVE) & (F.col("body_state") == INVALID_BODY), F.lit(INVALID_BODY))
        .when((action == SAVE) & F.col("_published").isNull(), F.lit("not_found"))
        .when(action == SAVE, F.lit("saved"))
        .when((action == UNSAVE) & F.col("schedule_id").isNull(), F.lit("invalid"))
        .when(action == UNSAVE, F.lit("removed"))
        .otherwise(F.lit("unknown_action"))
    )
    decided = with_target.withColumn("outcome", outcome).withColumn("user_id", user)
    named = F.col("outcome").isin("saved", "not_found", "removed")
    return decided.select(
        "command_id",
        "ts",
        "action",
        "user_id",
        F.when(named, F.col("schedule_id")).alias("schedule_id"),
        "outcome",
    )


def erased_users(decided: DataFrame) -> DataFrame:
    """``user_id``, erase time and whether the row is tombstoned now (outcome deleted)."""
    erases = decided.where(F.col("outcome").isin("deleted", "already_deleted"))
    return erases.groupBy("user_id").agg(
        F.min(F.struct(*_order())).alias("_first"),
        F.max(F.col("outcome") == "deleted").alias("tombstone"),
    ).select("user_id", F.col("_first.ts").alias("erased_at"), "tombstone")


def fold_saves(saved: DataFrame, decided: DataFrame) -> DataFrame:
    """Saved sets after applying accepted saves and unsaves, then erases.

    Per (user, set) pair, the stored row counts as a save before every
    command. The pair ends saved when a save follows its last unsave, with
    ``created_at`` of the first such save; erased users keep no saves.
    """
    base = saved.select(
        "user_id", "schedule_id", F.lit(SAVE).alias("action"), F.lit(0).alias("_seq"),
        F.col("created_at").alias("ts"), F.lit(None).cast("bigint").alias("command_id"),
    )
    events = decided.where(F.col("outcome").isin("saved", "removed")).select(
        "user_id", "schedule_id", "action", F.lit(1).alias("_seq"), "ts", "command_id"
    )
    ordered = F.struct("_seq", "ts", "command_id")
    pair = Window.partitionBy("user_id", "schedule_id")
    all_events = base.unionByName(events).withColumn(
        "_last_unsave", F.max(F.when(F.col("action") == UNSAVE, ordered)).over(pair)
    )
    live = all_events.where(
        (F.col("action") == SAVE) & (F.col("_last_unsave").isNull() | (ordered > F.col("_last_unsave")))
    )
    kept = live.groupBy("user_id", "schedule_id").agg(F.min_by("ts", ordered).alias("created_at"))
    gone = erased_users(decided).select("user_id")
    return kept.join(gone, "user_id", "left_anti")


def tombstone(users: DataFrame, erased: DataFrame) -> DataFrame:
    """Users with erased accounts tombstoned; the rows themselves are kept."""
    e = erased.where("tombstone").select(F.col("user_id").alias("_eid"), "erased_at")
    joined = users.join(e, users["id"] == e["_eid"], "left")
    hit = F.col("_eid").isNotNull()

    def pick(new, old: str):
        return F.when(hit, new).otherwise(F.col(old)).alias(old)

    return joined.select(
        "id",
        pick(F.lit(TOMBSTONE_NAME), "name"),
        pick(tombstone_email(F.col("id")), "email"),
        pick(F.lit(False), "email_verified"),
        pick(F.lit(None).cast("string"), "phone_number"),
        pick(F.lit(False), "phone_number_verified"),
        pick(F.lit(None).cast("string"), "image"),
        "created_at",
        pick(F.col("erased_at").cast("timestamp_ntz"), "updated_at"),
    )


def purge_rows(owned: DataFrame, erased: DataFrame) -> DataFrame:
    """The saves, sessions or accounts of users that are not erased."""
    return owned.join(erased.select("user_id"), "user_id", "left_anti").select(*owned.columns)
