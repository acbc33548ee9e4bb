"""Text helpers: white-space trimming, media URLs, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's String.prototype.trim strips it: tab, line feed,
# vertical tab, form feed, carriage return, space, no-break space, ogham space,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space and the byte-order mark.
WHITE_SPACE = (
    r"[\t\n\x{0B}\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
    r"\x{202F}\x{205F}\x{3000}\x{FEFF}]"
)
_TRIM = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z"

DEFAULT_MEDIA_BASE = "https://media.example.com"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (Unicode, not just ASCII)."""
    return F.regexp_replace(col_(c), _TRIM, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, or null when it is null or empty after trimming."""
    t = trim_ws(c)
    return F.when(t != "", t)


def media_url(c: Column | str, base: str = DEFAULT_MEDIA_BASE) -> Column:
    """Absolute media URL.

    Null or empty gives null; a lower-case ``http://`` or ``https://`` URL is
    kept; anything else loses one leading slash and gets ``base/`` in front.
    """
    c = col_(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("string"))
        .when(c.startswith("http://") | c.startswith("https://"), c)
        .otherwise(F.concat(F.lit(base + "/"), F.regexp_replace(c, "^/", "")))
    )


# HTML escapes in the order they must be applied: the ampersand first, so
# the other replacements are not escaped twice.
HTML_ESCAPES = (
    ("&", "&amp;"),
    ("<", "&lt;"),
    (">", "&gt;"),
    ('"', "&quot;"),
    ("'", "&#39;"),
)


def escape_html(c: Column | str) -> Column:
    out = col_(c)
    for raw, escaped in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def like_pattern(q: str) -> str:
    """A substring ILIKE pattern for ``q``; ``%`` and ``_`` in it stay wildcards.

    Backslashes are doubled so they match themselves instead of escaping the
    next character.
    """
    return "%" + q.replace("\\", "\\\\") + "%"
