"""Request-body parsing with JSON semantics: the last repeated key wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.text import col_, trim_ws

INVALID_JSON = "invalid_json"
INVALID_BODY = "invalid_body"
OK = "ok"


def parsed(body: Column | str) -> Column:
    """The body as a variant; null when absent or not JSON.

    The parser ignores text after a complete value. A body with such text can't
    stand both in an array and in an object, which tells it apart.
    """
    text = col_(body)
    alone = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in ("[]", ('{"b":', "}"))]
    return F.when(alone[0] & alone[1], F.try_parse_json(text))


def string_field(body: Column | str, key: str) -> Column:
    """``body[key]`` trimmed when the body is an object and the value a string, else null.

    Numbers, booleans or nested values under ``key`` do not count as strings.
    """
    v = F.try_variant_get(parsed(body), f"$.{key}", "variant")
    is_string = F.schema_of_variant(v) == "STRING"
    return F.when(is_string, F.nullif(trim_ws(F.variant_get(v, "$", "string")), F.lit("")))


def body_state(body: Column | str, key: str) -> Column:
    """``invalid_json``, ``invalid_body`` (no usable ``key``) or ``ok``."""
    return (
        F.when(parsed(body).isNull(), F.lit(INVALID_JSON))
        .when(string_field(body, key).isNull(), F.lit(INVALID_BODY))
        .otherwise(F.lit(OK))
    )
