"""Joins of moments with the intervals they fall into, split by time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_SECONDS = 7200


def moments_in_spans(
    moments: DataFrame, spans: DataFrame, on: list[str], at: str, start: str, end: str, slot_seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Rows of both sides with equal ``on`` and ``start <= at < end``.

    Time is cut into slots. A moment lies in one slot and a span in all that it touches,
    so the join has the slot in its key: an owner with very many rows is spread over
    the slots, and only rows near in time are compared.
    """
    last = moments.agg(F.max(at)).first()[0]
    if last is None:
        return moments.join(spans, on).limit(0)

    def slot(c):
        return F.floor(F.unix_micros(c) / F.lit(slot_seconds * 1_000_000))

    # No moment is later than the last one, so a span's slots end there however late it ends.
    touched = F.sequence(slot(F.col(start)), slot(F.least(F.col(end), F.lit(last).cast("timestamp"))))
    cut = spans.where(F.col(start) <= F.lit(last).cast("timestamp")).withColumn("_slot", F.explode(touched))
    near = moments.withColumn("_slot", slot(F.col(at))).join(cut, [*on, "_slot"])
    return near.where((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))).drop("_slot")
