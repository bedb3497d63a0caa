"""Job links: resolving against a board's base URL, validating, exporting and grouping.

Everything common runs as JVM column expressions. Only links the fast path cannot decide
(relative paths, dot segments, bracketed hosts, stray whitespace) go to an Arrow UDF that calls
the standard library's ``urljoin`` / ``urlsplit``; those are a small share of cards.
Python UDFs are not short-circuited inside ``when``, so the UDF is always given null for rows the
fast path handles and null-safe on its side. The UDFs are marked non-deterministic only so that
the optimizer never copies a call into a pushed-down filter, which would run it twice per row.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from ..session import ensure_workers_can_import
from .text import _col

# Link statuses of card links.
LINK_OK = "ok"
NO_LINK_ATTR = "no_link_attr"
UNRESOLVABLE_LINK = "unresolvable_link"

# Schemes after which an empty authority is still written as '//' when a URL is reassembled
# (the standard library's urllib.parse.uses_netloc).
USES_NETLOC = ["", "ftp", "http", "gopher", "nntp", "telnet", "imap", "wais", "file", "mms",
               "https", "shttp", "snews", "prospero", "rtsp", "rtsps", "rtspu", "rsync", "svn",
               "svn+ssh", "sftp", "nfs", "git", "git+ssh", "ws", "wss", "itms-services"]

# Schemes whose last path segment may carry ';params' (the standard library's
# urllib.parse.uses_params); for other schemes a ';' is part of the path.
USES_PARAMS = ["", "ftp", "hdl", "prospero", "http", "imap", "https", "shttp", "rtsp", "rtsps",
               "rtspu", "sip", "sips", "mms", "sftp", "tel"]

# A link that starts with '/' is simply appended to a bare-origin base unless it holds one of:
# tab/CR/LF, a leading '//', a '.' or '..' segment, an empty trailing ';', '?' or '#', an empty
# ';params' before '?' or '#', or an empty query before '#'.
_NEEDS_JOIN = r"[\t\r\n]|^//|/\.\.?(?:[/;?#]|\z)|[;?#]\z|;[?#]|\?#"
_UNSAFE = re.compile(r"^[\x00-\x20]+|[\t\r\n]")
_REFERENCE = re.compile(r"((?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?)([^?#]*)(.*)", re.DOTALL)
_BARE_ORIGIN = r"^[a-z][a-z0-9+.\-]*://[^/?#;@\[\]\s]+$"
_SPLIT = r"(?s)^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//[^/?#]*)?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$"
_PARAMS = r"(?s)^((?:.*/)?[^/;]*)(?:;(.*))?$"
_HTTP_AUTHORITY = r"(?i)^[\x00-\x20]*https?://([^/?#]*)"
_HTTP_START = r"(?i)^[\x00-\x20]*https?://[^/?#]"


def _unsafe_removed(c: Column) -> Column:
    """What URL splitting reads: tab, CR and LF deleted, leading C0 controls and spaces gone."""
    return F.regexp_replace(F.regexp_replace(c, r"[\t\r\n]", ""), r"^[\x00-\x20]+", "")


def _on_valid(values: pa.Array, compute, typ: pa.DataType, *others: pa.Array) -> pa.Array:
    """Apply ``compute`` to the non-null entries only; null entries stay null. Most rows reach
    the UDF as null (the column expression decided them), so only the rest are converted."""
    keep = pc.indices_nonzero(pc.is_valid(values))
    out = np.full(len(values), None, dtype=object)
    if len(keep):
        picked = [values.take(keep).to_pylist()] + [o.take(keep).to_pylist() for o in others]
        out[keep.to_numpy()] = [compute(*args) for args in zip(*picked)]
    return pa.array(out, type=typ)


def _join(href: str, base: str | None):
    """``href`` resolved against ``base``. ``urljoin`` drops empty path segments, which RFC 3986 keeps,
    so they are filled with a mark that the link does not hold and emptied again."""
    if base is None:
        return None
    start, path, rest = _REFERENCE.match(_UNSAFE.sub("", href)).groups(default="")
    try:
        joined = urljoin(base, href)
        if joined == href or "//" not in path:
            return joined
        mark = "\ue000"
        while mark in href:
            mark += mark
        return urljoin(base, start + re.sub("(?<=/)(?=/)", mark, path) + rest).replace(mark, "")
    except ValueError:
        return None


def _is_http(url: str) -> bool:
    try:
        parts = urlsplit(url)
    except ValueError:
        return False
    return parts.scheme in ("http", "https") and bool(parts.netloc)


def _urljoin(link: pa.Array, base: pa.Array) -> pa.Array:
    return _on_valid(link, _join, pa.string(), base)


def _http_link(link: pa.Array) -> pa.Array:
    return _on_valid(link, _is_http, pa.bool_())


_urljoin_udf = F.arrow_udf(_urljoin, StringType()).asNondeterministic()
_http_link_udf = F.arrow_udf(_http_link, BooleanType()).asNondeterministic()


def _ship_udfs() -> None:
    """The UDFs live in this package, so Python workers must be able to import it."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ensure_workers_can_import(spark)


def resolve_link(href, base) -> Column:
    """Absolute form of a card link; null when there is no link or it cannot be resolved.

    A link starting with 'http' (case-sensitive) is kept as it is; anything else is resolved
    against the board's base URL by RFC 3986 rules, and a link whose scheme differs from the
    base's is kept as written.
    """
    _ship_udfs()
    href, base = _col(href), _col(base)
    fast = base.rlike(_BARE_ORIGIN) & (
        (href == "") | (href.startswith("/") & ~href.rlike(_NEEDS_JOIN)))
    decided = href.isNull() | href.startswith("http") | fast
    slow = _urljoin_udf(F.when(~decided, href), F.when(~decided, base))
    return (F.when(href.isNull(), F.lit(None).cast("string"))
            .when(href.startswith("http"), href)
            .when(fast, F.concat(base, href))
            .otherwise(slow))


def link_status(href, resolved) -> Column:
    """'no_link_attr', 'unresolvable_link' or 'ok' for a card link and its resolved form."""
    return (F.when(_col(href).isNull(), F.lit(NO_LINK_ATTR))
            .when(_col(resolved).isNull(), F.lit(UNRESOLVABLE_LINK))
            .otherwise(F.lit(LINK_OK)))


def is_http_link(c) -> Column:
    """True when a link has scheme http or https (any case) and a non-empty authority, any
    bracket in the authority encloses one valid IPv6 host, and no other character in it stands for
    one that would end it, as '℀' does for 'a/c'. Null for null or ''."""
    _ship_udfs()
    c = _col(c)
    cleaned = F.regexp_replace(c, r"[\t\r\n]", "")
    authority = F.regexp_extract(cleaned, _HTTP_AUTHORITY, 1)
    has_authority = cleaned.rlike(_HTTP_START)
    special = has_authority & authority.rlike(r"[\[\]]|[^\x00-\x7F]")
    checked = _http_link_udf(F.when(special, c))
    return (F.when(F.coalesce(c, F.lit("")) == "", F.lit(None).cast("boolean"))
            .when(special, checked)
            .otherwise(has_authority))


def _url_parts(c: Column) -> dict[str, Column]:
    s = _unsafe_removed(c)
    path = F.regexp_extract(s, _SPLIT, 3)
    scheme = F.lower(F.regexp_extract(s, _SPLIT, 1))
    has_params = scheme.isin(USES_PARAMS)
    return {
        "scheme": scheme,
        "authority": F.substring(F.regexp_extract(s, _SPLIT, 2), 3, 1 << 30),
        "path": F.when(has_params, F.regexp_extract(path, _PARAMS, 1)).otherwise(path),
        "params": F.when(has_params, F.regexp_extract(path, _PARAMS, 2)).otherwise(F.lit("")),
        "full_path": path,
        "query": F.regexp_extract(s, _SPLIT, 4),
        "fragment": F.regexp_extract(s, _SPLIT, 5),
    }


def _prefixed(mark: str, part: Column) -> Column:
    return F.when(part != "", F.concat(F.lit(mark), part)).otherwise(F.lit(""))


def _serialized(c: Column, p: dict[str, Column]) -> Column:
    url = F.concat(p["path"], _prefixed(";", p["params"]))
    starts_slash = url.startswith("/")
    url = (F.when(p["authority"] != "",
                  F.concat(F.lit("//"), p["authority"],
                           F.when((url == "") | starts_slash, url)
                           .otherwise(F.concat(F.lit("/"), url))))
           .when(url.startswith("//"), F.concat(F.lit("//"), url))
           .when((p["scheme"] != "") & p["scheme"].isin(USES_NETLOC)
                 & ((url == "") | starts_slash), F.concat(F.lit("//"), url))
           .otherwise(url))
    url = F.concat(F.when(p["scheme"] != "", F.concat(p["scheme"], F.lit(":")))
                   .otherwise(F.lit("")), url)
    out = F.concat(url, _prefixed("?", p["query"]), _prefixed("#", p["fragment"]))
    return F.when(c.isNotNull(), out)


def serialize_link(c) -> Column:
    """Export form of a link: split it as a generic URI and reassemble it with the scheme
    lower-cased and empty ';params', '?query' and '#fragment' parts dropped. No dot-segment
    removal, host case and escapes kept; applying it twice equals applying it once.

    As one expression its parts are repeated many times over; on a DataFrame prefer
    ``with_serialized_link``, which computes each part once."""
    c = _col(c)
    return _serialized(c, _url_parts(c))


def with_serialized_link(df: DataFrame, src: str, name: str) -> DataFrame:
    """``df`` with column ``name`` holding ``serialize_link(src)``, computed in stages: the link
    is split into parts in one projection and reassembled in the next. The optimizer keeps the
    two apart because the costly parts are read more than once, so each regex runs once per row
    and the generated code stays small enough to be compiled."""
    parts = _url_parts(F.col(src))
    hidden = {k: f"__{name}_{k}" for k in parts}
    staged = df.withColumns({hidden[k]: v for k, v in parts.items()})
    out = _serialized(F.col(src), {k: F.col(v) for k, v in hidden.items()})
    return staged.withColumn(name, out).drop(*hidden.values())


def link_identity(c) -> Column:
    """What several keys of one job share: lower-cased scheme and authority, then the path with
    ';params' removed from every segment; query and fragment ignored."""
    p = _url_parts(_col(c))
    path = F.regexp_replace(p["full_path"], r";[^/]*", "")
    return F.concat(p["scheme"], F.lit("://"), F.lower(p["authority"]), path)


def job_identity(c) -> Column:
    """What all links of one job share: ``link_identity`` of a web link, any other link itself."""
    c = _col(c)
    return F.when(c.rlike("(?i)^https?://"), link_identity(c)).otherwise(c)
