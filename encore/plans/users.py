"""User-data jobs: profiles, saved sets, contact masking, notifications and
the command log (save, unsave, erase) applied in bulk.

Mutating jobs write new versions of the tables they change and publish them
together through a manifest (see :mod:`encore.sources.versions`); they return
what they decided, read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.contacts import (
    PHONE_DOMAIN,
    TOMBSTONE_DOMAIN,
    TOMBSTONE_NAME,
    is_e164,
    is_tombstoned,
    mask_email,
    mask_phone,
    phone_placeholder_email,
    tombstone_email,
)
from encore.functions.text import escape_html
from encore.operators import commands as cmd
from encore.operators.sessions import own_key
from encore.plans.catalog import published
from encore.session import run_dir
from encore.sources.tables import read_table
from encore.sources.versions import new_version, publish, read_published

SIGN_IN_TABLES = ("user_sessions", "accounts")
PROFILE_COLUMNS = (
    "id", "name", "email", "email_verified", "phone_number", "phone_number_verified", "created_at", "updated_at",
)


def saved_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's saves of still-published sets, newest first (rank 1..)."""
    saves = read_table(spark, tables_dir, "user_schedules")
    live = published(read_table(spark, tables_dir, "schedules")).select(F.col("id").alias("schedule_id"))
    visible = saves.join(live, "schedule_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.asc("schedule_id"))
    return visible.select("user_id", "schedule_id", "created_at", F.row_number().over(w).alias("rank"))


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile columns of every user, the image left out."""
    return read_table(spark, tables_dir, "app_users").select(*PROFILE_COLUMNS)


def mask_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user table reduced to masked e-mail and phone, safe to share."""
    users = read_table(spark, tables_dir, "app_users")
    return users.select("id", mask_email("email").alias("masked_email"), mask_phone("phone_number").alias("masked_phone"))


def phone_signups(spark: SparkSession, tables_dir: str, domain: str = PHONE_DOMAIN) -> DataFrame:
    """E.164 check and the placeholder e-mail and name of phone sign-ups."""
    users = read_table(spark, tables_dir, "app_users").where(F.col("phone_number").isNotNull())
    return users.select(
        "id",
        is_e164("phone_number").alias("phone_valid"),
        phone_placeholder_email("phone_number", domain).alias("placeholder_email"),
        F.col("phone_number").alias("placeholder_name"),
    )


DEFAULT_TEMPLATE = (
    "<p>Hello {name},</p><p>please verify {email} to save sets to your schedule.</p>"
)


def render_notifications(
    spark: SparkSession,
    tables_dir: str,
    template: str = DEFAULT_TEMPLATE,
    out_root: str | None = None,
) -> DataFrame:
    """Write an outbox of verification reminders for unverified users; sends nothing.

    Placeholder (phone sign-up) and tombstoned e-mails get no message. The
    template's ``{name}`` and ``{email}`` receive HTML-escaped user text.
    """
    root = (out_root or run_dir(spark, "render_notifications")).rstrip("/")
    users = read_table(spark, tables_dir, "app_users")
    email = F.col("email")
    due = users.where(
        ~F.col("email_verified")
        & ~email.endswith("@" + PHONE_DOMAIN)
        & ~email.endswith("@" + TOMBSTONE_DOMAIN)
    )
    parts = template.split("{name}")
    pieces = []
    for i, part in enumerate(parts):
        sub = part.split("{email}")
        for j, s in enumerate(sub):
            pieces.append(F.lit(s))
            if j < len(sub) - 1:
                pieces.append(escape_html("email"))
        if i < len(parts) - 1:
            pieces.append(escape_html("name"))
    outbox = due.select(F.col("id").alias("user_id"), email.alias("to_email"), F.concat(*pieces).alias("html"))
    outbox.write.mode("errorifexists").parquet(f"{root}/outbox")
    return spark.read.parquet(f"{root}/outbox")


def erasure_compliance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tombstoned users that still have saves or sessions, or uncleared personal fields."""
    users = read_table(spark, tables_dir, "app_users").where(is_tombstoned("email"))
    erased = users.select(F.col("id").alias("user_id"))
    saves = read_table(spark, tables_dir, "user_schedules").join(erased, "user_id", "left_semi")
    sessions = read_table(spark, tables_dir, "user_sessions").join(erased, "user_id", "left_semi")
    left_saves = saves.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("problem", F.lit("saves"))
    left_sessions = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "problem", F.lit("sessions")
    )
    not_cleared = (
        (F.col("name") != TOMBSTONE_NAME)
        | (F.col("email") != tombstone_email(F.col("id")))
        | F.col("phone_number").isNotNull()
        | F.col("image").isNotNull()
        | F.col("email_verified")
        | F.col("phone_number_verified")
    )
    fields = users.where(F.coalesce(not_cleared, F.lit(True))).select(
        F.col("id").alias("user_id"), F.lit(1).cast("bigint").alias("rows"), F.lit("fields").alias("problem")
    )
    return left_saves.unionByName(left_sessions).unionByName(fields).select("user_id", "problem", "rows")


# ---------------------------------------------------------------- commands


def command_log(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return cmd.distinct_commands(read_table(spark, tables_dir, "commands", strict=strict))


def ingest_command_log(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed, deduplicated command log with each command's target and body state.

    Saves whose body is not JSON or names no usable set are also written to a
    quarantine folder with the reason.
    """
    root = (out_root or run_dir(spark, "ingest_command_log")).rstrip("/")
    parsed = cmd.parse_commands(command_log(spark, tables_dir, strict=True))
    parsed.where(F.col("body_state").isin(cmd.INVALID_JSON, cmd.INVALID_BODY)).withColumn(
        "reason", F.col("body_state")
    ).write.mode("errorifexists").parquet(f"{root}/quarantine")
    parsed.select(
        "command_id", "ts", "action", "session_token", "session_email", "session_email_verified", "schedule_id",
        "body_state",
    ).write.mode("errorifexists").parquet(f"{root}/commands")
    return spark.read.parquet(f"{root}/commands")


def _decided(spark: SparkSession, tables_dir: str, actions: tuple[str, ...] | None) -> DataFrame:
    commands = command_log(spark, tables_dir)
    if actions is not None:
        commands = commands.where(F.col("action").isin(*actions))
    resolved = cmd.resolve_commands(
        commands, read_table(spark, tables_dir, "user_sessions"), read_table(spark, tables_dir, "app_users")
    )
    ids = published(read_table(spark, tables_dir, "schedules")).select("id")
    return cmd.decide(resolved, ids)


def _write_decisions(spark: SparkSession, root: str, decided: DataFrame) -> DataFrame:
    """Write every decision once; later steps read the written copy."""
    path = f"{root}/decisions/v={new_version()}"
    decided.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def save_schedules(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Decide every save request and add accepted saves idempotently to the saved sets.

    A new pair gets the earliest time of its accepted saves; a stored pair
    keeps its ``created_at``. Returns one outcome row per command.
    """
    root = (out_root or run_dir(spark, "save_schedules")).rstrip("/")
    decided = _write_decisions(spark, root, _decided(spark, tables_dir, (cmd.SAVE,)))
    saves = read_table(spark, tables_dir, "user_schedules")
    firsts = decided.where(F.col("outcome") == "saved").groupBy("user_id", "schedule_id").agg(
        F.min("ts").alias("created_at")
    )
    new_pairs = firsts.join(saves, ["user_id", "schedule_id"], "left_anti").select(*saves.columns)
    publish(spark, root, new_version(), {"user_schedules": saves.unionByName(new_pairs)})
    return decided.select("command_id", "user_id", "schedule_id", "outcome")


def unsave_schedules(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Decide every unsave request and remove the named pairs (missing pairs are a no-op)."""
    root = (out_root or run_dir(spark, "unsave_schedules")).rstrip("/")
    decided = _write_decisions(spark, root, _decided(spark, tables_dir, (cmd.UNSAVE,)))
    removed = decided.where(F.col("outcome") == "removed").select("user_id", "schedule_id")
    saves = read_table(spark, tables_dir, "user_schedules")
    kept = saves.join(removed, ["user_id", "schedule_id"], "left_anti").select(*saves.columns)
    publish(spark, root, new_version(), {"user_schedules": kept})
    return decided.select("command_id", "user_id", "schedule_id", "outcome")


def tables_after_erasure(spark: SparkSession, tables_dir: str, decided: DataFrame) -> dict[str, DataFrame]:
    """The four user tables once the decided erasures are carried out."""
    erased = cmd.erased_users(decided)
    return {
        "app_users": cmd.tombstone(read_table(spark, tables_dir, "app_users"), erased),
        **{t: cmd.purge_rows(read_table(spark, tables_dir, t), erased) for t in ("user_schedules", *SIGN_IN_TABLES)},
    }


def erase_accounts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Erase accounts on request: tombstone users, purge their saves, sessions and sign-in accounts.

    The four new tables are published together; user rows are kept.
    """
    root = (out_root or run_dir(spark, "erase_accounts")).rstrip("/")
    decided = _write_decisions(spark, root, _decided(spark, tables_dir, (cmd.ERASE,)))
    publish(spark, root, new_version(), tables_after_erasure(spark, tables_dir, decided))
    return decided.select("command_id", "user_id", "outcome")


def apply_commands(
    spark: SparkSession,
    tables_dir: str,
    root: str,
    version: str,
    commands: DataFrame | None = None,
    after: str | None = None,
) -> dict[str, str]:
    """Fold commands in ``(ts, command_id)`` order into new user tables under ``root``.

    Starts from the tables published as version ``after``, or from the given ones. Writes
    the outcome of every command and new versions of user_schedules, app_users,
    user_sessions and accounts, published together; earlier versions are only read.
    """

    def before(table: str) -> DataFrame:
        return read_table(spark, tables_dir, table) if after is None else read_published(spark, root, table, after)

    commands = command_log(spark, tables_dir) if commands is None else cmd.distinct_commands(commands)
    resolved = cmd.resolve_commands(commands, before("user_sessions"), before("app_users"))
    ids = published(read_table(spark, tables_dir, "schedules")).select("id")
    outcomes_path = f"{root}/outcomes/v={version}"
    cmd.decide(resolved, ids).write.mode("errorifexists").parquet(outcomes_path)
    decided = spark.read.parquet(outcomes_path)
    erased = cmd.erased_users(decided)
    return publish(
        spark,
        root,
        version,
        {
            "user_schedules": cmd.fold_saves(before("user_schedules"), decided),
            "app_users": cmd.tombstone(before("app_users"), erased),
            **{table: cmd.purge_rows(before(table), erased) for table in SIGN_IN_TABLES},
        },
    ) | {"outcomes": outcomes_path}


def apply_user_commands(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """The saved sets after the whole command log is applied in event order."""
    root = (out_root or run_dir(spark, "apply_user_commands")).rstrip("/")
    paths = apply_commands(spark, tables_dir, root, new_version())
    return spark.read.parquet(paths["user_schedules"])


def apply_monthly_commands(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the command log one UTC month at a time, each month on the tables the last one published.

    This is how the log is applied in operation, when a month's commands arrive after the
    earlier ones were folded in. The first month starts from the given tables, in a rerun too.
    Returns one row per month: its commands, and how many saves, sessions and erased users
    the published tables hold after it.
    """
    root = (out_root or run_dir(spark, "apply_monthly_commands")).rstrip("/")
    commands = read_table(spark, tables_dir, "commands")
    month = F.trunc("ts", "month")
    rows, version = [], None
    for (first_day,) in sorted(commands.select(month).distinct().collect()):
        after, version = version, new_version()
        paths = apply_commands(spark, tables_dir, root, version, commands.where(month == F.lit(first_day)), after)
        state = {name: spark.read.parquet(path) for name, path in paths.items()}
        rows.append(
            (
                first_day,
                state["outcomes"].count(),
                state["user_schedules"].count(),
                state["user_sessions"].count(),
                state["app_users"].where(is_tombstoned("email")).count(),
            )
        )
    return spark.createDataFrame(rows, "month date, commands bigint, saves bigint, sessions bigint, erased bigint")


IDENTIFYING = {
    "commands": ("session_token", "session_email", "session_email_verified"),
    "request_log": ("session_token", "edge_ip", "forwarded_for", "user_agent"),
}


def erase_from_logs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Carry erasures through to the logs: clear what identifies erased users in both.

    A row is theirs if it bears a token of one of their sessions or, in the command log, their
    e-mail address, both as stored before the erasure. The new logs are published together with the
    user tables after the erasure. Returns how many values each changed row lost.
    """
    root = (out_root or run_dir(spark, "erase_from_logs")).rstrip("/")
    decided = _write_decisions(spark, root, _decided(spark, tables_dir, (cmd.ERASE,)))
    tables = tables_after_erasure(spark, tables_dir, decided)
    gone = tables["app_users"].where(is_tombstoned("email")).select(F.col("id").alias("user_id"))
    tokens = read_table(spark, tables_dir, "user_sessions").join(gone, "user_id", "left_semi").select(
        F.col("token").alias("_token"), F.lit(True).alias("_by_token")
    )
    emails = read_table(spark, tables_dir, "app_users").join(gone, F.col("id") == F.col("user_id"), "left_semi").select(
        F.col("email").alias("_email"), F.lit(True).alias("_by_email")
    )
    changed = []
    for log, row_id in (("commands", "command_id"), ("request_log", "request_id")):
        rows = read_table(spark, tables_dir, log)
        marked = rows.join(
            tokens.where("_token != ''").distinct(), own_key("session_token", row_id) == F.col("_token"), "left"
        )
        theirs = F.col("_by_token").isNotNull()
        if "session_email" in rows.columns:
            known = emails.where("_email != ''").distinct()
            marked = marked.join(known, own_key("session_email", row_id) == F.col("_email"), "left")
            theirs = theirs | F.col("_by_email").isNotNull()
        held = sum(F.col(c).isNotNull().cast("int") for c in IDENTIFYING[log])
        changed.append(
            marked.where(theirs).select(F.lit(log).alias("log"), F.col(row_id).alias("row_id"), held.alias("cleared"))
        )
        tables[log] = marked.select(
            *[F.when(~theirs, F.col(c)).alias(c) if c in IDENTIFYING[log] else c for c in rows.columns]
        )
    version = new_version()
    publish(spark, root, version, tables)
    path = f"{root}/cleared/v={version}"
    changed[0].unionByName(changed[1]).distinct().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def personal_data_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """What the user tables hold about each person, written as one JSON document per user.

    Lists are in order of creation. Tokens and passwords are never read.
    """
    root = (out_root or run_dir(spark, "personal_data_export")).rstrip("/")
    titles = read_table(spark, tables_dir, "schedules").select(F.col("id").alias("schedule_id"), "title")
    saves = read_table(spark, tables_dir, "user_schedules").join(titles, "schedule_id", "left")
    histories = {
        "saved_sets": (saves, ("created_at", "schedule_id"), ("schedule_id", "title", "created_at")),
        "sessions": (
            read_table(spark, tables_dir, "user_sessions"), ("created_at", "id"),
            ("created_at", "expires_at", "ip_address", "user_agent"),
        ),
        "accounts": (
            read_table(spark, tables_dir, "accounts"), ("created_at", "id"),
            ("provider_id", "account_id", "scope", "created_at"),
        ),
    }
    out = read_table(spark, tables_dir, "app_users")
    columns = list(out.columns)
    for name, (rows, order, shown) in histories.items():
        entry = F.struct(F.struct(*order).alias("order"), F.struct(*shown).alias("shown"))
        of_user = rows.groupBy(F.col("user_id").alias("id")).agg(F.array_sort(F.collect_list(entry)).alias(name))
        of_user = of_user.withColumn(name, F.transform(name, lambda e: e["shown"]))
        out = out.join(of_user, "id", "left").withColumn(
            name, F.coalesce(name, F.array().cast(of_user.schema[name].dataType))
        )
    version = new_version()
    out.select(*columns, *histories).write.mode("errorifexists").parquet(f"{root}/people/v={version}")
    people = spark.read.parquet(f"{root}/people/v={version}")
    whole = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    people.write.mode("errorifexists").options(**whole).json(f"{root}/documents/v={version}")
    return people


def command_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands per UTC day, action and outcome, as the ordered fold decides them."""
    decided = _decided(spark, tables_dir, None)
    return decided.groupBy(F.to_date("ts").alias("day"), "action", "outcome").agg(
        F.count(F.lit(1)).alias("commands")
    )
