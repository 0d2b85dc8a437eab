"""Column functions for cleaning text and deriving names from it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_like,
    regexp_replace,
    replace,
    substring_index,
)

from tillhouse.functions import ColumnOrName

# Product URLs in the feed contain this placeholder instead of the site address.
SITE_PLACEHOLDER = "{countryLang}"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return whether all of ``text`` matches a Java regular expression."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def delete_quotes(text: ColumnOrName) -> Column:
    """Remove single and double quotes from ``text``."""
    return replace(replace(text, lit("'")), lit('"'))


def sanitize_text(text: ColumnOrName) -> Column:
    """Normalize descriptive text for the warehouse: remove quotes and replace null with an empty string."""
    return coalesce(delete_quotes(text), lit(""))


def expand_url(url: ColumnOrName, site: str) -> Column:
    """Replace the placeholder in a feed URL with the site address."""
    return replace(url, lit(SITE_PLACEHOLDER), lit(site))


def file_stem(path: ColumnOrName) -> Column:
    """Return the last segment of ``path`` without a trailing ``.csv``."""
    return regexp_replace(substring_index(path, "/", -1), r"\.csv\z", "")
