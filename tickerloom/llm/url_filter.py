"""Classify URLs as allowed or blocked using site rules and a URL blocklist.

The blocklist may be far too large to broadcast, and few pages match it. A blocked Bloom filter
(Putze, Sanders and Singler, 2007) therefore rules out most pages without a shuffle. Only candidate
matches are hash-joined with the full blocklist, which removes the false positives.
"""

import string
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tickerloom.functions.columns import evaluate_once
from tickerloom.llm.frames import text_or_empty
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each.
BLOCK_WORDS = 8
BITS_PER_URL = 16
# The Bloom filter is broadcast, so it is capped at 64 MB. Above 33 million URLs, more false
# positives reach the join, but the results are unchanged.
MAX_BLOCKS = 1 << 20

# Query parameters that identify the traffic source and don't affect page content.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased."""
    host = regexp_extract(url, r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, credentials, `www.`, default ports, trailing slashes, tracking parameters
    and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?$", "")
    parameters = F.filter(
        split(regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    path_and_query = concat_ws("?", rtrim(url_path(url), lit("/")), query)
    return concat(nullif(host, lit("")), path_and_query)


class Blocklist(NamedTuple):
    """Deduplicated `canonical` URLs and their Bloom filter, stored as (`block`, `words`) rows."""

    urls: DataFrame
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls, blocked_urls: DataFrame, bits_per_url: float = BITS_PER_URL
    ) -> "Blocklist":
        """Build a blocklist from the `url` column, dropping duplicates, nulls and hostless URLs."""
        canonical = blocked_urls.select(
            evaluate_once(canonical_url(col("url"))).alias("canonical")
        )
        urls = materialize(canonical.dropna().distinct(), "blocklist")
        n_blocks = min(
            max(ceil(urls.count() * bits_per_url / (64 * BLOCK_WORDS)), 1), MAX_BLOCKS
        )
        blocks = urls.groupBy(_block(n_blocks).alias("block")).agg(
            array(*(bit_or(mask) for mask in _bloom_masks())).alias("words")
        )
        return cls(urls, blocks, n_blocks)

    def screen(self, df: DataFrame) -> DataFrame:
        """Add a `possible` flag for Bloom filter hits on `canonical`; may have false positives."""
        with_block = df.withColumn("block", _block(self.n_blocks))
        joined = with_block.join(broadcast(self.blocks), "block", "left")
        bit_checks = [
            col("words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bloom_masks())
        ]
        is_candidate = reduce(and_, bit_checks, col("canonical").isNotNull())
        return joined.select(
            *df.columns, coalesce(is_candidate, lit(False)).alias("possible")
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add a `listed` flag that is true if the `canonical` URL is on the blocklist."""
        screened = self.screen(df)
        blocked_urls = self.urls.withColumn("listed", lit(True)).hint("shuffle_hash")
        candidates = lookup_join(
            screened.filter("possible"), blocked_urls, ["canonical"], "left"
        )
        combined = candidates.unionByName(
            screened.filter("NOT possible"), allowMissingColumns=True
        )
        return combined.select(*df.columns, col("listed").isNotNull().alias("listed"))


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical` and `listed` for each page.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, pages on
    the blocklist are blocked and the rest are allowed. A URL that is null or lacks `://` has an
    empty host and path and is allowed. Rows are classified independently, so ids may be null or
    duplicated. Empty input produces an empty result.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        evaluate_once(canonical_url(url)).alias("canonical"),
    )
    rule = _longest_matching_rule(rules)
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return blocklist.look_up(parsed).select(
        *("page_id", "host", "path"),
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], blocklist_verdict).alias("verdict"),
        *("canonical", "listed"),
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule_struct = struct(
            lit(host + path).alias("name"), lit(verdict).alias("verdict")
        )
        matches.append(when(host_matches & col("path").startswith(path), rule_struct))
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _block(n_blocks: int) -> Column:
    return pmod(xxhash64("canonical"), lit(n_blocks))


def _bloom_masks() -> list[Column]:
    """Return a single-bit mask per block word, from successive 6-bit slices of a second URL hash."""
    digest = xxhash64(xxhash64("canonical"))
    bits = [
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int") for i in range(BLOCK_WORDS)
    ]
    return [call_function("shiftleft", lit(1).cast("long"), bit) for bit in bits]
