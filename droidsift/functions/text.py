"""Column functions over manifest and code text: permission, URL and host extraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A manifest line names a permission when it holds both markers.
PERMISSION_LINE_MARKERS = ["permission ", ' android:name="']
PERMISSION_NAME_PATTERN = r'android:name="([a-zA-Z0-9_\.]+)"'

# First URL on a line: scheme, ":/", then URL characters, not ending in ?!:,.;
URL_PATTERN = r"(https?):/[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]"
# Host of a URL: what lies between "://" and the next "/".
HOST_PATTERN = r"(https?)://([-a-zA-Z0-9+&@#%?=~_|!:,.;]+)/"
# A valid host: two or more lower-case labels of letters, digits and inner hyphens.
VALID_HOST_PATTERN = (
    r"^(?:[a-z0-9](?:[a-z0-9-]{0,61}[a-z0-9])?\.)+[a-z0-9][a-z0-9-]{0,61}[a-z0-9]$"
)
BARE_SCHEMES = ["", "http://", "https://"]

UNIDENTIFIED_LEVEL = "unidentified"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_all(col, terms, case_sensitive: bool = False) -> Column:
    """True when the string holds every term as a literal substring."""
    c = _col(col)
    if not case_sensitive:
        c = F.lower(c)
        terms = [t.lower() for t in terms]
    return reduce(lambda a, b: a & b, [c.contains(F.lit(t)) for t in terms])


def contains_text(col, text: str, case_sensitive: bool = False) -> Column:
    """True when the string holds `text` as a literal substring."""
    return contains_all(col, [text], case_sensitive)


def is_permission_line(line="line") -> Column:
    l = _col(line)
    return reduce(lambda a, b: a & b, [l.contains(m) for m in PERMISSION_LINE_MARKERS])


def permission_name(line="line") -> Column:
    """First `android:name` value made of ASCII letters, digits, `_` and `.`, else ''."""
    return F.regexp_extract(_col(line), PERMISSION_NAME_PATTERN, 1)


def first_url(line="line") -> Column:
    """First http(s) URL on a line, '' when none."""
    return F.regexp_extract(_col(line), URL_PATTERN, 0)


def url_host(url="url") -> Column:
    """Host part of a URL; '' when no `/` follows the host."""
    return F.regexp_extract(_col(url), HOST_PATTERN, 2)


def is_valid_host(host="domain") -> Column:
    return _col(host).rlike(VALID_HOST_PATTERN)


def is_url_literal_line(line="line", schemes=("http://", "https://")) -> Column:
    """A smali string-literal line mentioning one of the given scheme markers."""
    l = _col(line)
    any_scheme = reduce(lambda a, b: a | b, [l.contains(s) for s in schemes])
    return l.contains("const-string") & any_scheme
