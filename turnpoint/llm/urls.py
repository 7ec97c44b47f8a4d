"""Classify URLs against host and path rules using an equi-join on hash prefixes.

Each URL is expanded into lookup expressions that combine its host suffixes with its path prefixes.
Only host depths and path lengths that appear in the rules are generated, so a very long URL costs
no more than a short one, and no URL is ever scanned against a list of patterns.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from turnpoint.functions.literals import literal, quoted
from turnpoint.llm.rows import wrap_in_struct, join_lookup
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import derive, derive_once, project, summarize
from turnpoint.storage import materialize

RULES_SCHEMA = "host STRING, path STRING, verdict STRING"

_ADDED_COLUMNS = ("host", "path", "rule", "verdict")
_HOST_LABEL_COUNT = r"size(split(host, '\\.'))"


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages`` based on ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Existing columns with any of these four names are replaced.

    A rule (see `RULES_SCHEMA`) matches its host and all subdomains when its path is a prefix of the
    URL path. The longest rule takes precedence, with ties broken by longer host, then by ``block``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. A rule with a null path
    covers its entire host. Rules lacking a host or an ``allow`` or ``block`` verdict are ignored.

    The join key is the first ``prefix_bytes`` bytes of SHA-256; the full digest verifies matches.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")
    rule_index_df = materialize(
        _with_hash_prefix(_normalize_rules(rules), "rule", prefix_bytes)
    )
    parsed_df = wrap_in_struct(
        pages,
        host=_ascii_lower("regexp_extract(coalesce(string(url), ''), '://([^/?#]*)')"),
        path="regexp_extract(coalesce(string(url), ''), '://[^/?#]*([^?#]*)')",
    )
    parsed_df = derive(parsed_df, location="concat(host, path)")

    probes_df = _with_hash_prefix(
        _expand_lookup_expressions(parsed_df, rule_index_df), "expression", prefix_bytes
    )
    precedence_expr = (
        "struct(length(rule), length(host), verdict = 'block', rule, verdict)"
    )
    lookup_df = project(
        rule_index_df, "prefix", rule_digest="digest", fit=precedence_expr
    )
    candidates_df = join_lookup(
        probes_df.select("location", "prefix", "digest"), lookup_df, "prefix"
    )
    best_match_df = summarize(
        candidates_df.filter("digest = rule_digest"), ["location"], fit="max(fit)"
    )
    verdicts_df = materialize(
        best_match_df.select("location", "fit.rule", "fit.verdict")
    )

    passthrough_columns = [
        f"document.{quoted(name)}"
        for name in pages.columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    classified_df = join_lookup(parsed_df, verdicts_df, "location", "left")
    verdict_expr = f"coalesce(verdict, {literal(default)})"
    return project(
        classified_df,
        *passthrough_columns,
        "host",
        "path",
        "rule",
        verdict=verdict_expr,
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _normalize_rules(rules: DataFrame) -> DataFrame:
    normalized_df = project(
        rules.filter("host <> '' AND verdict IN ('allow', 'block')"),
        "verdict",
        host=_ascii_lower("host"),
        path="regexp_replace(coalesce(string(path), ''), '^(?=[^/])', '/')",
    )
    return derive(normalized_df.distinct(), rule="concat(host, path)")


def _with_hash_prefix(df: DataFrame, column: str, prefix_bytes: int) -> DataFrame:
    hashed_df = derive_once(df, digest=f"unhex(sha2({column}, 256))")
    return derive(
        hashed_df,
        prefix=f"bigint(conv(hex(substr(digest, 1, {prefix_bytes})), 16, 10))",
    )


def _expand_lookup_expressions(
    parsed_df: DataFrame, rule_index_df: DataFrame
) -> DataFrame:
    """Explode each location into host suffix and path prefix pairs with lengths used by rules."""
    rule_lengths = collect_aggregates(
        rule_index_df,
        labels=f"collect_set({_HOST_LABEL_COUNT})",
        folders="collect_set(length(path)) FILTER (WHERE endswith(path, '/'))",
        others="collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    )
    label_counts, dir_lengths, non_dir_lengths = (
        f"cast({literal(sorted(v))} AS ARRAY<INT>)" for v in rule_lengths.values()
    )
    host_depths = f"filter({label_counts}, n -> n <= {_HOST_LABEL_COUNT})"
    prefix_lengths = f"""array_union(filter({dir_lengths}, n -> substr(path, n, 1) = '/'),
        filter({non_dir_lengths}, n -> n <= length(path)))"""
    suffixes_df = derive(
        parsed_df.select("location", "host", "path"), depth=f"explode({host_depths})"
    )
    lookup_expr = "concat(substring_index(host, '.', -depth), left(path, cut))"
    return project(
        derive(suffixes_df, cut=f"explode({prefix_lengths})"),
        "location",
        expression=lookup_expr,
    )
