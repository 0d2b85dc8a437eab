"""URL filtering with a small set of rules and a blocklist of any size.

The blocklist is indexed by a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters", 2007): a URL hashes to one block of eight 64-bit words and sets one bit in each. The filter has a
bounded size, so it is broadcast and nearly all unlisted URLs avoid a shuffle. Only candidate matches are verified with
an exact hash join.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tillhouse.llm.columns import restore_input_columns, nest_input_columns
from tillhouse.llm.partitions import hash_to_group, store
from tillhouse.operators.joins import lookup

_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# 16 bits per URL, for a false positive rate of about 0.1%.
_URLS_PER_BLOCK = 32
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid|msclkid|mc_[ce]id)(=|$)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: Literal["allow", "block"], name: str) -> "Rule":
        """The rule for a ``name`` such as ``example.net/en/``. A bare host stands for all its paths."""
        host, slash, path = name.partition("/")
        return cls(verdict, host.lower(), slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group_index), lit("")
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``. Empty if absent."""
    return translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``. Empty if the URL has no host part."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column | str) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and fragment, and sorts
    the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(extract_path(url), lit("/"))
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules take precedence on ties."""
    cases = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def _bloom_bit_mask(word_index: int) -> Column:
    return expr(
        f"shiftleft(1L, int(shiftright(xxhash64(1, canonical), {6 * word_index}) & 63))"
    )


class Blocklist:
    """The canonicalized URLs from the ``url`` column of ``listed``, with a Bloom filter over them.

    Nulls, duplicates and URLs without a host are dropped. The filter has at most ``max_blocks`` blocks of 64 bytes.
    Exceeding its capacity only sends more false positives to the join; the results remain exact.
    """

    def __init__(self, listed: DataFrame, max_blocks: int = 1 << 20):
        self.urls = store(
            listed.select(canonicalize_url("url").alias("canonical"))
            .dropna()
            .distinct(),
            "blocklist",
        )
        self._block = hash_to_group(
            "canonical", min(self.urls.count() // _URLS_PER_BLOCK + 1, max_blocks)
        )
        word_aggs = (
            bit_or(_bloom_bit_mask(index)).alias(word)
            for index, word in enumerate(_BLOOM_WORD_COLUMNS)
        )
        self._filter = store(
            self.urls.groupBy(self._block.alias("block")).agg(*word_aggs),
            "bloom-filter",
        )

    def screen(self, df: DataFrame) -> DataFrame:
        """Add a ``possible`` column that is true for all blocklisted ``canonical`` URLs and a few false positives."""
        bits_set = (
            col(word).bitwiseAND(_bloom_bit_mask(index)) != 0
            for index, word in enumerate(_BLOOM_WORD_COLUMNS)
        )
        is_candidate = reduce(
            operator.and_, bits_set, col("canonical").isNotNull()
        ).eqNullSafe(True)
        joined = df.withColumn("block", self._block).join(
            broadcast(self._filter), "block", "left"
        )
        return joined.withColumn("possible", is_candidate).drop(
            "block", *_BLOOM_WORD_COLUMNS
        )


def classify_urls(
    pages: DataFrame,
    blocklist: Blocklist,
    rules: Sequence[Rule] = (),
    salt_col: str = "page_id",
) -> DataFrame:
    """Allow or block each row by its ``url``, using the longest matching rule and falling back to the blocklist.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Each input row produces exactly
    one output row, including duplicates, and empty input gives empty output. ``salt_col`` should vary among rows with
    the same URL, so that skewed URLs are spread across tasks.

    Returns:
        ``pages`` with the added columns ``host``, ``path``, ``rule`` (the matched rule, or null), ``verdict`` and
        ``listed`` (whether the URL is blocklisted). Existing columns with these names are overwritten.
    """
    parsed = nest_input_columns(
        pages,
        key=col(salt_col),
        host=extract_host("url"),
        path=extract_path("url"),
        canonical=canonicalize_url("url"),
    )
    screened = blocklist.screen(parsed)
    blocklist_urls = blocklist.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined_candidates = lookup(
        screened.filter("possible"), blocklist_urls, ["canonical"], spread_by=["key"]
    )
    classified = (
        joined_candidates.unionByName(
            screened.filter("NOT possible"), allowMissingColumns=True
        )
        .withColumns(
            {"listed": col("listed").isNotNull(), "fitting": _match_longest_rule(rules)}
        )
        .withColumn("rule", col("fitting.name"))
        .withColumn(
            "verdict", expr("coalesce(fitting.verdict, if(listed, 'block', 'allow'))")
        )
    )
    return restore_input_columns(
        classified, "host", "path", "rule", "verdict", "listed"
    )
