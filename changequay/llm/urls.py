"""URL filtering by host and path rules and a blocklist of any size, using only column expressions and joins."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changequay.functions.columns import column, evaluate_once, literal
from changequay.llm.bloom import BlockedBloomFilter
from changequay.llm.frames import ascii_lower, pack_row, unpack_row
from changequay.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"

# Query parameters that only track where a visitor came from.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for ``host`` and its subdomains, matching paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The host and path, concatenated."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased authority, between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_extract_after_scheme(url, r"([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``; empty if absent."""
    return _extract_after_scheme(url, r"[^/?#]*([^?#]*)")


def host_name(url: Column) -> Column:
    """Return ``url_host`` without the user info, port or trailing dot."""
    return F.regexp_replace(url_host(url), r"(?s)^.*@|\.?(:\d*)?\z", "")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, ports 80 and 443, unnecessary percent-encoding, empty and dot
    segments, tracking parameters and the fragment. The remaining query parameters are sorted.
    """
    host = F.regexp_replace(
        url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    parameters = F.split(
        _normalize_percent_encoding(_extract_after_scheme(url, r"[^?#]*\??([^#]*)")),
        "&",
    )
    query = F.array_join(
        F.sort_array(
            F.filter(
                parameters,
                lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
            )
        ),
        "&",
    )
    base_url = F.concat(
        host, _remove_dot_segments(_normalize_percent_encoding(url_path(url)))
    )
    return F.when(
        host != "", F.regexp_replace(F.concat(base_url, F.lit("?"), query), r"\?\z", "")
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[Rule] = (),
    url_col: str = "url",
    bits_per_key: float = 12,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, ``is_listed`` and ``verdict``.

    The longest matching rule wins; ties go to a block rule, then to the first by name. If no rule matches,
    a page is blocked when its ``canonical_url`` equals that of a ``url`` in ``blocklist``. A bounded-size Bloom
    filter rules out most pages without a shuffle. Only possible hits go through an exact join with the blocklist.

    A null, empty or hostless URL has an empty host and is allowed. URLs are not truncated. Duplicate pages are
    each classified, duplicates and nulls in the blocklist have no effect, and either input may be empty.
    """
    blocked_keys = Lookup.of(
        blocklist.select(canonical_url(F.col("url").cast("string")).alias("key"))
        .dropna()
        .distinct()
    )
    bloom = BlockedBloomFilter.of(blocked_keys.table, "key", bits_per_key)
    url = column(url_col).cast("string")
    rows = pack_row(
        pages,
        host=url_host(url),
        path=url_path(url),
        key=evaluate_once(canonical_url(url)),
    )

    probed = bloom.probe(rows, "key")
    exact_lookup = Lookup(
        blocked_keys.table.withColumn("found", F.lit(True)), blocked_keys.is_small
    )
    candidates = exact_lookup.join_to(probed.filter("may_hit"), "key", "left")
    all_rows = candidates.unionByName(
        probed.filter("not may_hit"), allowMissingColumns=True
    )

    rule = F.col("rule")
    is_listed = F.col("found").isNotNull()
    return unpack_row(
        all_rows.withColumn(
            "rule", _find_matching_rule(F.col("host"), F.col("path"), rules)
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.concat(rule["host"], rule["path"]),
        is_listed=is_listed,
        verdict=F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW)),
    )


def _find_matching_rule(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_array = literal(
        [vars(rule) for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_rule), 0)


def _extract_after_scheme(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), f"://{pattern}", 1)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        escape = F.substring(part, 1, 3)
        rest = F.substr(part, F.lit(4))
        return (
            F.when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(F.substring(part, 2, 2)).cast("string"), rest),
            )
            .when(part.startswith("%"), F.concat(F.upper(escape), rest))
            .otherwise(part)
        )

    return F.array_join(F.transform(F.split(text, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    joined_path = F.concat_ws("/", F.lit(""), segments)
    return F.when(
        path.contains("/.."), F.aggregate(segments, F.lit(""), resolve_segment)
    ).otherwise(joined_path)
