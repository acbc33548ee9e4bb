"""Web origins of URLs, parsed as browsers parse them.

Hosts have many spellings: percent escapes, letters of any script, IPv4 addresses in
octal, hexadecimal or with fewer than four parts. Column expressions can't undo these,
so this is a function over batches; apply it to distinct values.
"""

from __future__ import annotations

import ipaddress
import re
import unicodedata
from urllib.parse import quote, unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from encore.functions.text import trim_ws

DEFAULT_PORTS = {"ftp": 21, "file": None, "http": 80, "https": 443, "ws": 80, "wss": 443}
_URL = re.compile(r"([A-Za-z][A-Za-z0-9+.\-]*):(.*)", re.S)
# Characters that no host may hold; a domain may hold no control character, % or DEL either.
_FORBIDDEN = re.compile(r"[\0\t\n\r #/:<>?@\[\\\]^|]")
_FORBIDDEN_DOMAIN = re.compile(r"[\0-\x20\"#%/:<>?@\[\\\]^`{|}\x7f]")
_IGNORED = dict.fromkeys([0xAD, 0x200B, 0x2060, 0xFEFF, *range(0xFE00, 0xFE10)])
_ADDRESS = re.compile(r"(\[[^\]]*\]|[^:]*)(?::(.*))?", re.S)
_NUMBER = re.compile(r"0[xX][0-9A-Fa-f]*|[0-9]+")


def _ipv4(host: str) -> str | None:
    """A dotted or plain number as an address; None if it is out of range or no number."""
    parts = host.removesuffix(".").split(".")
    if len(parts) > 4 or not all(_NUMBER.fullmatch(p) for p in parts):
        return None
    try:
        numbers = [
            int(p[2:] or "0", 16) if p[:2] in ("0x", "0X") else int(p, 8) if p[0] == "0" and len(p) > 1 else int(p)
            for p in parts
        ]
    except ValueError:  # an 8 or 9 in an octal number
        return None
    *firsts, last = numbers
    if any(n > 255 for n in firsts) or last >= 256 ** (5 - len(numbers)):
        return None
    return str(ipaddress.IPv4Address(last + sum(n << 8 * (3 - i) for i, n in enumerate(firsts))))


def _ipv6(text: str) -> str | None:
    """An address in brackets, its longest run of zero groups left out."""
    if "%" in text:
        return None
    try:
        groups = [f"{int(ipaddress.IPv6Address(text)) >> 16 * i & 0xFFFF:x}" for i in range(7, -1, -1)]
    except ValueError:
        return None
    runs = [(n, -i) for i in range(8) for n in range(2, 9 - i) if groups[i : i + n] == ["0"] * n]
    if runs:
        n, i = max(runs)
        return f"[{':'.join(groups[:-i])}::{':'.join(groups[n - i :])}]"
    return f"[{':'.join(groups)}]"


def _domain(host: str) -> str | None:
    """A domain in lower-case ASCII, or the address it stands for."""
    decoded = unquote_to_bytes(host).decode("utf-8", "replace").translate(_IGNORED)
    labels = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", decoded).lower()).replace("。", ".").split(".")
    ascii_host = ".".join(p if p.isascii() else "xn--" + p.encode("punycode").decode() for p in labels)
    if not ascii_host or _FORBIDDEN_DOMAIN.search(ascii_host) or "\ufffd" in decoded:
        return None
    last = ascii_host.removesuffix(".").rpartition(".")[2]
    return _ipv4(ascii_host) if _NUMBER.fullmatch(last) else ascii_host


def url_origin(url: str) -> str | None:
    """``scheme://host[:port]`` of an absolute URL without its default port, or None if it is no valid URL.

    A URL without a host, such as ``myapp://``, gives its scheme and ``://``.
    """
    parsed = _URL.fullmatch(re.sub(r"[\t\n\r]", "", url.strip("".join(map(chr, range(33))))))
    if not parsed:
        return None
    scheme, rest = parsed[1].lower(), parsed[2]
    special = scheme in DEFAULT_PORTS
    if special:
        rest = re.sub(r"^[^?#]*", lambda path: path[0].replace("\\", "/"), rest)
    if special and scheme != "file":
        rest = "//" + rest.lstrip("/")
    if not rest.startswith("//"):
        return f"{scheme}://"
    authority = re.split(r"[/?#]", rest[2:], maxsplit=1)[0]
    _, credentials, address = authority.rpartition("@")
    split = _ADDRESS.fullmatch(address)
    if not split:
        return None
    host, port = split.groups()
    if port and (not re.fullmatch(r"[0-9]+", port) or int(port) > 65535):
        return None
    if not host:
        allowed = port is None and not credentials and (not special or scheme == "file")
        return f"{scheme}://" if allowed else None
    if host.startswith("["):
        host = _ipv6(host[1:-1])
    elif special:
        host = _domain(host)
    else:
        host = None if _FORBIDDEN.search(host) else quote(host, safe="!\"$%&'()*+,-.;=_`{}~")
    if host is None:
        return None
    shown = "" if not port or int(port) == DEFAULT_PORTS.get(scheme) else f":{int(port)}"
    return f"{scheme}://{host}{shown}"


@F.pandas_udf(StringType())
def _origins(urls: pd.Series) -> pd.Series:
    return urls.map(url_origin, na_action="ignore")


def web_origin(value: Column | str) -> Column:
    """The origin of a URL column; null where there is no valid URL."""
    return _origins(trim_ws(value))
