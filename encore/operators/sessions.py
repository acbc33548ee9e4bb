"""Session resolution: which user a request or command acts for.

A token resolves when a session with exactly that token exists and the
event's time is before the session's ``expires_at`` (stored without zone,
read as UTC). Rows without a token skip the join entirely, so the many
anonymous requests never meet in one join task under a null key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def own_key(column: str, row_id: str) -> Column:
    """``column`` as a join key; rows without a value get one of their own, which no table holds.

    So the many rows without a token, user or target don't meet in one task.
    """
    return F.coalesce(F.col(column), F.concat(F.lit("\0"), F.col(row_id).cast("string")))


def sessions_by_token(sessions: DataFrame) -> DataFrame:
    """One row per token: ``_token``, ``_expires`` (instant) and ``_session_user``.

    Tokens are unique in a sound table; should one repeat, the session that
    lasts longest (then the smallest id) is the one a token resolves to.
    """
    expires = F.col("expires_at").cast("timestamp")
    best = F.min_by(F.struct(F.col("user_id"), expires.alias("expires")), F.struct((-F.unix_micros(expires)), F.col("id")))
    return (
        sessions.where(F.col("token").isNotNull())
        .groupBy(F.col("token").alias("_token"))
        .agg(best.alias("_s"))
        .select("_token", F.col("_s.expires").alias("_expires"), F.col("_s.user_id").alias("_session_user"))
    )


def attach_session_user(
    rows: DataFrame,
    sessions: DataFrame,
    token: str = "session_token",
    ts: str = "ts",
    out: str = "user_id",
) -> DataFrame:
    """Add ``out``: the user of the live session behind ``token`` at ``ts``, else null."""
    by_token = sessions_by_token(sessions)
    with_token = rows.where(F.col(token).isNotNull())
    without = rows.where(F.col(token).isNull()).withColumn(out, F.lit(None).cast("string"))
    joined = with_token.join(
        by_token,
        (with_token[token] == by_token["_token"]) & (with_token[ts] < by_token["_expires"]),
        "left",
    )
    resolved = joined.withColumn(out, F.col("_session_user")).drop("_token", "_expires", "_session_user")
    return resolved.unionByName(without)
