"""Contact helpers: e-mail and phone masks, E.164 checks, placeholder e-mails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.text import col_, trim_ws

PHONE_DOMAIN = "phone.example.local"
TOMBSTONE_DOMAIN = "example.invalid"
TOMBSTONE_NAME = "Deleted User"
MASK = "***"

_E164 = r"^\+[1-9][0-9]{7,14}\z"


def mask_email(email: Column | str) -> Column:
    """``al***@x.org`` style mask; ``***`` when there is no domain."""
    e = col_(email)
    parts = F.split(e, "@", -1)
    local = F.element_at(parts, 1)
    domain = F.coalesce(F.get(parts, 1), F.lit(""))
    head = (
        F.when(F.length(local) == 0, F.lit("*"))
        .when(F.length(local) <= 2, F.substring(local, 1, 1))
        .otherwise(F.substring(local, 1, 2))
    )
    return F.when(e.isNull(), F.lit(None).cast("string")).when(
        domain == "", F.lit(MASK)
    ).otherwise(F.concat(head, F.lit(MASK + "@"), domain))


def mask_phone(phone: Column | str) -> Column:
    """First four and last two characters around ``***``; ``***`` up to four."""
    p = col_(phone)
    n = F.length(p)
    return F.when(p.isNull(), F.lit(None).cast("string")).when(n <= 4, F.lit(MASK)).otherwise(
        F.concat(F.substring(p, 1, 4), F.lit(MASK), F.substring(p, -2, 2))
    )


def is_e164(phone: Column | str) -> Column:
    return F.coalesce(trim_ws(phone).rlike(_E164), F.lit(False))


def phone_placeholder_email(phone: Column | str, domain: str = PHONE_DOMAIN) -> Column:
    """Digits and ``+`` of the number, ``+`` spelled ``plus``, at ``domain``."""
    kept = F.regexp_replace(col_(phone), r"[^0-9+]", "")
    return F.concat(F.replace(kept, F.lit("+"), F.lit("plus")), F.lit("@" + domain))


def is_tombstoned(email: Column | str, domain: str = TOMBSTONE_DOMAIN) -> Column:
    return F.coalesce(col_(email).endswith("@" + domain), F.lit(False))


def tombstone_email(user_id: Column | str, domain: str = TOMBSTONE_DOMAIN) -> Column:
    return F.concat(F.lit("deleted+"), col_(user_id), F.lit("@" + domain))
