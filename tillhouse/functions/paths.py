"""Encode arbitrary text as file and directory names that are valid on any file system."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    lit,
    md5,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
)

from tillhouse.functions import ColumnOrName

# File systems limit names to 255 bytes.
_MAX_NAME_LENGTH = 200
_READABLE_PREFIX_LENGTH = 40


def percent_decode(text: ColumnOrName) -> Column:
    """Decode the ``%XX`` escapes in a path. Unlike URL query decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def escape_path(path: ColumnOrName) -> Column:
    """Escape ``path`` so that it is safe to store and Spark will list it. :func:`unescape_path` is the exact inverse.

    Letters, digits, ``.``, ``-``, ``_`` and ``/`` are preserved unless they would make a file hidden. Other bytes
    become ``%XX`` and an empty segment becomes ``%``. Long segments are split into subdirectories, marked by ``+``.
    """
    replacements = {
        r"\+": "%20",
        r"\*": "%2A",
        "%2F": "/",
        r"(?<![^/])\.": "%2E",
        "(?<![^/])_|_(?![^/])": "%5F",
        "(?<![^/])(?![^/])": "%",
        f"[^/]{{{_MAX_NAME_LENGTH}}}(?=[^/])": "$0+/+",
    }
    escaped = url_encode(path)
    for pattern, replacement in replacements.items():
        escaped = regexp_replace(escaped, pattern, replacement)
    return escaped


def unescape_path(escaped: ColumnOrName) -> Column:
    return url_decode(regexp_replace(replace(escaped, lit("+/+")), "%(?![^/])", ""))


def safe_partition_name(text: ColumnOrName) -> Column:
    """Build one directory name from a readable prefix and a hash of ``text``. Lossy, so rows must retain ``text``."""
    prefix = regexp_replace(
        left(text, lit(_READABLE_PREFIX_LENGTH)), "[^A-Za-z0-9]", "_"
    )
    return coalesce(concat(prefix, lit("-"), left(md5(text), lit(12))), lit("null"))
