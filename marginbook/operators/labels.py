"""Fuzzy matching of misspelled region labels to their canonical spelling."""

import re
import string
import unicodedata
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.operators.components import connected_components
from marginbook.operators.joins import LookupTable
from marginbook.operators.regions import ReportingRegions
from marginbook.policy import OTHER
from marginbook.sources.layout import repartition_if_small
from marginbook.sources.scratch import materialize


def cluster_labels(tracker: DataFrame) -> DataFrame:
    """Cluster labels transitively by edit distance 1, ignoring accents, case and extra spaces.

    Each label gets its cluster's ``canonical`` (most frequent) label, label count and row count.
    """
    labeled = tracker.where(F.col("region").isNotNull()).withColumnRenamed(
        "region", "raw_region"
    )
    counts = labeled.groupBy("raw_region").agg(F.count("*").alias("n_rows"))
    labels = materialize(counts.withColumn("form", normalize_label("raw_region")))

    # Node ids are non-deterministic, so materialize the table to keep them stable.
    distinct_forms = labels.select("form").distinct()
    nodes = materialize(
        distinct_forms.withColumn("node", F.monotonically_increasing_id())
    )
    components = nodes.join(connected_components(_typo_links(nodes)), "node", "left")
    root_lookup = LookupTable(
        components.select("form", F.coalesce("root", "node").alias("root"))
    )

    members = root_lookup.join_to(labels, ["form"])
    most_frequent = F.min(F.struct(-F.col("n_rows"), "raw_region"))
    clusters = members.groupBy("root").agg(
        most_frequent["raw_region"].alias("canonical"),
        F.count("*").alias("cluster_labels"),
        F.sum("n_rows").alias("cluster_rows"),
    )
    return LookupTable(clusters).join_to(members, ["root"]).drop("root", "form")


def find_misspelled_region_deals(
    deals: DataFrame, clusters: DataFrame, regions: ReportingRegions
) -> DataFrame:
    """Return deals in Other that misspell a reporting region, with that region as ``canonical``."""
    canonical_labels = clusters.select("raw_region", F.col("canonical").alias("region"))
    canonical_labels = canonical_labels.where(F.col("region") != OTHER)
    corrections = regions.lookup.join_to(canonical_labels, ["region"], "left_semi")
    unmatched_deals = deals.where(F.col("region") == OTHER)
    return LookupTable(
        corrections.selectExpr("raw_region", "region AS canonical")
    ).join_to(unmatched_deals, ["raw_region"])


def normalize_label(label: Column | str) -> Column:
    """Strip accents, uppercase ASCII letters, and trim and collapse spaces."""
    accent_pattern = re.compile(r"[\u0300-\u036f]")

    # Spark has no built-in function for Unicode decomposition.
    @F.pandas_udf("string")
    def strip_accents(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda text: accent_pattern.sub("", unicodedata.normalize("NFD", text))
        )

    uppercased = F.translate(
        strip_accents(label), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.trim(F.regexp_replace(uppercased, " +", " "))


def typo_blocking_keys(label: Column | str) -> Column:
    """Generate a blocking key for each single-character wildcard, at or between characters.

    Two strings share a key if and only if they are within one insertion, deletion or substitution
    of each other. A key encodes the prefix and suffix around the wildcard. Both are chained hashes,
    so the cost is linear in the string length.
    """

    def extend_digest(digest: bytes, character: str) -> bytes:
        return blake2b(digest + character.encode(), digest_size=12).digest()

    def build_keys(text: str) -> list[bytes]:
        prefixes = list(accumulate(text, extend_digest, initial=bytes(12)))
        suffixes = list(accumulate(reversed(text), extend_digest, initial=bytes(12)))[
            ::-1
        ]
        return [
            prefix + suffix
            for aligned in (suffixes, suffixes[1:])
            for prefix, suffix in zip(prefixes, aligned)
        ]

    @F.pandas_udf("array<binary>")
    def blocking_keys_udf(labels: pd.Series) -> pd.Series:
        return labels.map(build_keys)

    return blocking_keys_udf(label)


def _typo_links(nodes: DataFrame) -> DataFrame:
    """Build edges with the same connected components as all label pairs within edit distance 1.

    Avoids pairwise comparison: labels sharing a blocking key are all within one edit of each
    other, so each is linked only to the key's minimum node id. This is linear in total text length.
    """
    blocking_key = F.explode(typo_blocking_keys("form")).alias("gap")
    node_keys = materialize(repartition_if_small(nodes).select("node", blocking_key))
    key_stats = node_keys.groupBy("gap").agg(
        F.min("node").alias("least"), F.count("*").alias("forms")
    )
    return (
        LookupTable(key_stats.where("forms > 1"))
        .join_to(node_keys, ["gap"])
        .select("node", "least")
    )
