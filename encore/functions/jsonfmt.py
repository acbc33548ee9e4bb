"""JSON rendering of documents: camelCase keys, nulls kept, UTC timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.text import col_


def camel(name: str) -> str:
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def timestamp_text(ts: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` in UTC, trailing fraction zeros dropped."""
    t = col_(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    # The jobs run with the session time zone set to UTC (see encore.session).
    whole = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    return F.when(
        t.isNotNull(),
        F.concat(whole, F.when(micros != 0, F.concat(F.lit("."), fraction)).otherwise(F.lit("")), F.lit("+00")),
    )


def to_json_text(value: Column) -> Column:
    """JSON text of a struct, with null fields written as JSON null."""
    return F.to_json(value, {"ignoreNullFields": "false"})
