"""Applying the command log continuously as commands arrive.

Each batch stores only what its own commands do: accepted saves and unsaves, and
erases. No earlier batch is read for that, because later commands change nothing
about an outcome but one thing: after an erase a user has no session any more.
And an erased user keeps no saved set, whatever came before or after.

The state is the fold of all stored effects in the order of ``(ts, command_id)``,
so a late command takes its proper place, and a repeated delivery adds nothing.
Every ``MERGE_EVERY`` batches, the effects that can still matter are merged into
one table, from which readers and the next merge go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.operators import commands as cmd
from encore.plans.catalog import published
from encore.session import run_dir
from encore.sources.tables import read_table
from encore.streaming.request_stream import run_batches, table_source
from encore.streaming.sinks import committed, last_committed, write_attempt

MERGE_EVERY = 32
EFFECTS = "command_id bigint, ts timestamp, action string, user_id string, schedule_id string, outcome string"
LASTING = ("saved", "removed", "deleted", "already_deleted")


def run_command_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> None:
    """Apply every command file available now to the state below ``root``.

    Keep ``merge_every`` the same for all runs on one ``root``.
    """
    sessions, users = (read_table(spark, tables_dir, t) for t in ("user_sessions", "app_users"))
    published_ids = published(read_table(spark, tables_dir, "schedules")).select("id")

    def write(batch: DataFrame, attempt: str, batch_id: int) -> None:
        resolved = cmd.resolve_commands(cmd.distinct_commands(batch), sessions, users)
        lasting = cmd.decide(resolved, published_ids).where(F.col("outcome").isin(*LASTING))
        added = write_attempt(lasting, root, "effects", attempt)
        if (batch_id + 1) % merge_every == 0:
            earlier = stored_effects(spark, root, merge_every)
            write_attempt(live_effects(earlier.unionByName(added)), root, "merged", attempt)

    run_batches(spark, "commands", source_dir, root, write, max_files_per_trigger)


def stored_effects(spark: SparkSession, root: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """The newest merged effects and those of all batches committed since."""
    merged = last_committed(spark, root, f"(batch_id + 1) % {merge_every} = 0")
    if merged is None:
        return committed(spark, root, "effects", EFFECTS).drop("batch_id")
    since = committed(spark, root, "effects", EFFECTS, f"batch_id > {merged}")
    return committed(spark, root, "merged", EFFECTS, f"batch_id = {merged}").unionByName(since).drop("batch_id")


def live_effects(effects: DataFrame) -> DataFrame:
    """The effects that the state may still depend on, whatever arrives later.

    These are an erased user's first erase, and else, for each user and set, the
    last unsave and all saves after it: a late unsave may undo some of these.
    """
    order = F.struct("ts", "command_id")
    erases = effects.where(F.col("action") == cmd.ERASE)
    first = erases.groupBy("user_id").agg(F.min_by(F.struct(*effects.columns), order).alias("first")).select("first.*")
    others = effects.where(F.col("action") != cmd.ERASE).join(erases, "user_id", "left_anti")
    last_unsave = F.max(F.when(F.col("action") == cmd.UNSAVE, order)).over(Window.partitionBy("user_id", "schedule_id"))
    live = others.withColumn("_last_unsave", last_unsave).where(F.col("_last_unsave").isNull() | (order >= F.col("_last_unsave")))
    return first.unionByName(cmd.distinct_commands(live.drop("_last_unsave")).select(*effects.columns))


def current_state(
    spark: SparkSession, tables_dir: str, root: str, merge_every: int = MERGE_EVERY
) -> dict[str, DataFrame]:
    """Saved sets, users, sessions and accounts after all committed batches."""
    effects = stored_effects(spark, root, merge_every)
    erased = cmd.erased_users(effects)
    saves = read_table(spark, tables_dir, "user_schedules")
    return {
        "user_schedules": cmd.fold_saves(saves, effects).select(*saves.columns),
        "app_users": cmd.tombstone(read_table(spark, tables_dir, "app_users"), erased),
        **{t: cmd.purge_rows(read_table(spark, tables_dir, t), erased) for t in ("user_sessions", "accounts")},
    }


def apply_user_commands_stream(
    spark: SparkSession, tables_dir: str, source_dir: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Saved sets after streaming the command log; equals the batch fold of the whole log."""
    root = (out_root or run_dir(spark, "apply_user_commands_stream")).rstrip("/")
    source = source_dir or table_source(tables_dir, "commands")
    run_command_stream(spark, source, tables_dir, root)
    return current_state(spark, tables_dir, root)["user_schedules"]
