"""URL classification using a small set of manual rules and a blocklist of any size.

The blocklist is compiled into a Bloom filter cascade over all keys in the corpus. Pages are then
classified map-side, with no false positives and no join, so hot hosts cause no data skew.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    explode,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    substring_index,
    transform,
    translate,
    when,
)

from cellmill.llm.bloom_cascade import MAX_CASCADE_BYTES, BloomCascade
from cellmill.llm.frames import private_name
from cellmill.workspace import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Add `host` (after the first `://`, up to `/`, `?` or `#`, ASCII-lowercased) and `path` (up to `?` or `#`).

    Both are empty if `url` is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def find_domains_with_terms(pages: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Build a blocklist from each host's shortest `domain` suffix whose first label has one of `terms` as a whole word."""

    def has_term(label: Column) -> Column:
        return arrays_overlap(split(label, "[^a-z]+"), lit(list(terms)))

    depth = array_position(
        reverse(transform(split("name", r"\."), has_term)), True
    ).cast("int")
    return (
        _distinct_hostnames(pages)
        .where(depth > 0)
        .select(_domain_suffix(col("name"), depth).alias("domain"))
        .distinct()
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed_domain` and `verdict` (allow or block).

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is
    blocked when its host or a parent domain is a `domain` in `blocklist`; this lookup ignores any userinfo,
    port or trailing dot in the host. Pages without a host are allowed. Null and duplicate blocklist
    entries have no effect. A cascade larger than `max_cascade_bytes` is split into parts that are applied
    sequentially. No rows are dropped, and existing columns with the same names as the added ones are replaced.
    """
    entries = blocklist.select(
        _ascii_lower(col("domain")).alias("key"), lit(True).alias("listed")
    )
    entries = materialize(entries.where("key != ''").distinct())
    # A suffix with more labels than the longest entry can never match, so cap the suffixes generated per host.
    max_labels = entries.agg(F.max(_count_labels(col("key")))).first()[0] or 1
    keys = (
        _distinct_hostnames(pages)
        .select(explode(_domain_suffixes(col("name"), max_labels)).alias("key"))
        .distinct()
    )
    labeled_keys = materialize(
        keys.join(entries, "key", "left").fillna({"listed": False})
    )

    result = parse_urls(pages).withColumn("listed_domain", lit(None).cast("string"))
    match_col = private_name("listed")
    prior_if_shorter = when(
        length("listed_domain") < length(match_col), col("listed_domain")
    )
    for i, cascade in enumerate(BloomCascade.in_parts(labeled_keys, max_cascade_bytes)):
        matched_domains = cascade.members(
            _domain_suffixes(_normalize_hostname(col("host")), max_labels)
        )
        result = (materialize(result) if i else result).withColumn(
            match_col, get(matched_domains, 0)
        )
        result = result.withColumn(
            "listed_domain", coalesce(prior_if_shorter, match_col, "listed_domain")
        ).drop(match_col)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    conditions = [(rule.fits(col("host"), col("path")), rule) for rule in sorted_rules]
    blocklist_verdict = when(col("listed_domain").isNull(), ALLOW).otherwise(BLOCK)
    return result.withColumns(
        {
            "rule": coalesce(
                *(when(matches, rule.name) for matches, rule in conditions),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(matches, rule.verdict) for matches, rule in conditions),
                blocklist_verdict,
            ),
        }
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_hostname(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _distinct_hostnames(pages: DataFrame) -> DataFrame:
    return (
        parse_urls(pages.select("url"))
        .select("host")
        .distinct()
        .select(_normalize_hostname(col("host")).alias("name"))
    )


def _count_labels(hostname: Column) -> Column:
    return array_size(split(hostname, r"\."))


def _domain_suffix(hostname: Column, n_labels: Column) -> Column:
    return call_function("substring_index", hostname, lit("."), -n_labels)


def _domain_suffixes(hostname: Column, max_labels: int) -> Column:
    """Return the hostname's domain suffixes of up to `max_labels` labels, starting with the top-level domain."""
    depths = sequence(lit(1), least(_count_labels(hostname), lit(max_labels)))
    return transform(depths, lambda depth: _domain_suffix(hostname, depth))
