"""Allow or block URLs using pattern rules, each indexed by its least frequent literal token.

A token is a run of letters and digits. A URL can only match a rule if it contains all of the rule's
complete tokens, so looking up the URL's tokens finds every candidate rule. Only the candidates'
regular expressions are evaluated, so the cost does not grow with the number of other rules.

A small index is embedded in the query plan as a literal, so pages are matched without a shuffle. A
larger one is joined to the distinct (host, path) pairs, whose verdicts are joined back to the pages.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.literals import array_literal
from marginbook.operators.joins import LookupTable, salted_join
from marginbook.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
#: Added to every URL's tokens. Rules with no complete token are indexed under it.
_WILDCARD_TOKEN = ""
_MAX_INDEX_BYTES_IN_PLAN = 2**20


def split_urls(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased ``host`` and the ``path`` parsed from each ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, and the path continues up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's; ``*`` matches any text within the host or path.
    The longest rule takes precedence; ties go to a blocking rule, then to the lexicographically
    last. If no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is
    treated as empty. Rules with a null host or verdict, or a non-empty path that does not start
    with ``/``, are ignored.
    """
    parsed = split_urls(pages.drop("rule", "verdict"))
    index = LookupTable(
        index_rules(rules, parsed.select(F.explode(_url_tokens()).alias("token")))
    )
    fits_in_plan = index.is_small and index.n_bytes <= _MAX_INDEX_BYTES_IN_PLAN
    result = (
        _apply_rules_by_lookup(parsed, index)
        if fits_in_plan
        else _apply_rules_by_join(parsed, index)
    )
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each ``rule`` and its ``expression`` by its ``token`` that occurs in the fewest URLs.

    Ties go to the longest token.
    """
    # The path is a prefix, so a token at its end may be partial, as may one next to a wildcard.
    complete_token_pattern = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
    rule_text = F.concat(
        "host", F.when(F.col("path") == "", "/").otherwise(F.col("path"))
    )
    token = F.explode_outer(
        F.regexp_extract_all(rule_text, F.lit(complete_token_pattern), 0)
    )
    candidates = (
        rules.dropna(subset=["verdict", "host"])
        .select("verdict", _ascii_lower(F.col("host")).alias("host"), "path")
        .fillna({"path": ""})
        .where((F.col("path") == "") | F.col("path").startswith("/"))
        .select(
            F.concat("host", "path").alias("rule"),
            "verdict",
            _rule_regex().alias("expression"),
            token.alias("token"),
        )
        .fillna({"token": _WILDCARD_TOKEN})
    )
    rule_tokens = LookupTable(candidates.select("token").distinct())
    token_counts = (
        rule_tokens.join_to(url_tokens, ["token"], "semi").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        LookupTable(token_counts)
        .join_to(candidates, ["token"], "left")
        .groupBy("rule", "verdict", "expression")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _apply_rules_by_lookup(pages: DataFrame, index: LookupTable) -> DataFrame:
    """Look up each row's tokens in a literal hash table, as Spark map lookups are linear scans."""
    buckets = [[] for _ in range(2 * index.n_rows + 1)]

    def hash_to_bucket(token: Column) -> Column:
        return F.pmod(F.hash(token), len(buckets))

    for bucket_id, entry in index.table.select(
        hash_to_bucket(F.col("token")), F.struct("*")
    ).collect():
        buckets[bucket_id].append(entry.asDict())
    hash_table = array_literal(buckets, f"array<{index.table.schema.simpleString()}>")

    def lookup_rules(token: Column) -> Column:
        return F.filter(
            hash_table[hash_to_bucket(token)], lambda entry: entry.token == token
        )

    candidates = F.flatten(F.transform(_url_tokens(), lookup_rules))
    matches = F.filter(candidates, lambda entry: _matches_url(entry.expression))
    best_match = F.array_max(
        F.transform(matches, lambda entry: _rule_precedence(entry.rule, entry.verdict))
    )
    fields = {name: F.col("rule")[name] for name in ("rule", "verdict")}
    return pages.withColumn("rule", best_match).withColumns(fields)


def _apply_rules_by_join(pages: DataFrame, index: LookupTable) -> DataFrame:
    distinct_urls = materialize(pages.select("host", "path").distinct())
    best_matches = (
        index.join_to(
            distinct_urls.withColumn("token", F.explode(_url_tokens())), ["token"]
        )
        .where(_matches_url(F.col("expression")))
        .groupBy("host", "path")
        .agg(F.max(_rule_precedence(F.col("rule"), F.col("verdict"))).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return salted_join(pages, best_matches, ["host", "path"], "left")


def _url_tokens() -> Column:
    tokens = F.regexp_extract_all(F.concat("host", "path"), F.lit("[A-Za-z0-9]+"), 0)
    return F.array_union(tokens, F.lit([_WILDCARD_TOKEN]))


def _matches_url(pattern: Column) -> Column:
    return F.regexp_like(F.concat("host", "path"), pattern)


def _rule_precedence(rule: Column, verdict: Column) -> Column:
    return F.struct(
        F.length(rule), verdict == BLOCK, rule.alias("rule"), verdict.alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _rule_regex() -> Column:
    """Convert a rule to a regular expression over a URL's concatenated host and path."""

    def glob_to_regex(column: str, wildcard_regex: str) -> Column:
        escaped = F.regexp_replace(column, r"[\p{Punct}&&[^*]]", r"\\$0")
        return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))

    subdomains = F.lit(r"(?s)\A(?:[^/]*\.)?")
    host_end = F.lit(r"(?=/|\z)")
    return F.concat(
        subdomains,
        glob_to_regex("host", "[^/]*"),
        host_end,
        glob_to_regex("path", ".*"),
    )
