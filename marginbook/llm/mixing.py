"""Mix data sources to target weights by upsampling and downsampling documents.

::

    docs = add_word_counts(docs)
    plan = plan_mix(assign_weights(compute_source_sizes(docs), {"books": 3, "web": 1}))
    mixed = resample_documents(docs, plan)

Only per-source aggregates are shuffled, so skewed sources are not a problem. Sources stay in a
DataFrame throughout, so their cardinality is unbounded. Null is treated as a regular source.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.functions.literals import literal_dataframe
from marginbook.functions.names import unique_column_name
from marginbook.llm.documents import hash_fraction, valid_text
from marginbook.operators.joins import LookupTable
from marginbook.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PLAN_COLUMNS = ("source_size", "target", "rate")


def add_word_counts(docs: DataFrame) -> DataFrame:
    """Add ``size``: the full text's word count, split on ASCII whitespace, or 0 for null text.

    The rest of this module works with any other ``size`` measure, such as a token count.
    """
    return docs.withColumn(
        "size", F.regexp_count(valid_text(), F.lit(_WORD_PATTERN)).cast("long")
    )


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``. Null sizes count as 0."""
    total_size = F.coalesce(F.sum("size"), F.lit(0)).cast("long")
    return docs.groupBy("source").agg(total_size.alias("source_size"))


def assign_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default_weight: float = 0
) -> DataFrame:
    """Add each source's ``weight`` from ``weights``, falling back to ``default_weight``."""
    rows = ({"name": name, "given": weight} for name, weight in weights.items())
    weight_lookup = F.broadcast(
        literal_dataframe(sources.sparkSession, rows, "name string, given double")
    )
    join_condition = F.col("source").cast("string").eqNullSafe(F.col("name"))
    joined = sources.select("source", "source_size").join(
        weight_lookup, join_condition, "left"
    )
    weight = F.coalesce("given", F.lit(float(default_weight)))
    return joined.select("source", "source_size", weight.alias("weight"))


def plan_mix(
    sources: DataFrame, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute a ``target`` size and sampling ``rate`` from each ``source_size`` and ``weight``.

    The total budget is ``share`` times the combined source size, allocated by weight. Each target
    is capped at ``max_rate`` times its source size, and the excess is redistributed by weight. If
    every source is capped, the mix falls short of the budget. The rate is the expected number of
    copies per document. It is 0 for sources with zero size or with a zero or null weight.
    """
    if not (0 <= share < math.inf and 0 < max_rate < math.inf):
        raise ValueError(
            "the share must be 0 or more, and the highest rate more than 0"
        )
    weight = F.col("weight")
    size = F.col("source_size")
    weight_or_zero = F.coalesce(weight.cast("double"), F.lit(0.0)).alias("weight")
    sources = materialize(sources.select("source", size, weight_or_zero))
    is_invalid = (weight < 0) | (weight >= math.inf)
    total_size, n_invalid = sources.agg(F.sum(size), F.count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} sources have a weight that is negative or not finite"
        )

    size_cap = size * float(max_rate)
    target = F.least(
        weight * _solve_size_per_weight(sources, size_cap, share * (total_size or 0)),
        size_cap,
    )
    rate = (
        F.when(size == 0, 0.0)
        .when(target == size_cap, float(max_rate))
        .otherwise(target / size)
    )
    return sources.withColumns({"target": target, "rate": rate})


def resample_documents(
    docs: DataFrame, plan: DataFrame, seed: int = 0, keep_unused: bool = False
) -> DataFrame:
    """Resample documents at their source's rate: ``floor(rate)`` copies, plus at most one more.

    The fractional part of the rate is the probability of the extra copy. Sampling uses a hash of
    the seed and the row's ``doc_id``, ``source`` and ``size``, so it is deterministic across reruns
    and task retries, and raising a rate only adds copies. Rows that match on those three columns,
    such as duplicates, get the same outcome. A source's expected output size is its target, with a
    standard deviation of at most ``sqrt(sum(size ** 2)) / 2`` over its documents.

    Adds the source's ``source_size``, ``target`` and ``rate``, and a zero-based ``copy`` index.
    Documents of size 0 are sampled normally. Documents whose source is missing from the plan get no
    copies. With ``keep_unused``, each unsampled document is kept as one row with a null ``copy``.
    """
    join_key = unique_column_name("source_key", docs)
    # Wrap the key in a struct to make the join null-safe: structs containing null compare equal.
    rates = LookupTable(plan.select(F.struct("source").alias(join_key), *_PLAN_COLUMNS))
    joined = rates.join_to(
        docs.drop(*_PLAN_COLUMNS).withColumn(join_key, F.struct("source")),
        [join_key],
        "left",
    )

    base_copies = F.floor("rate")
    sample_hash = hash_fraction(F.lit(seed), "doc_id", "source", "size")
    n_copies = base_copies + (sample_hash < F.col("rate") - base_copies).cast("long")
    copy_indices = F.when(
        n_copies > 0, F.sequence(F.lit(0), (n_copies - 1).cast("int"))
    )
    explode_fn = F.explode_outer if keep_unused else F.explode
    return joined.withColumn("copy", explode_fn(copy_indices)).drop(join_key)


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Find the size allocated per unit of weight by water-filling, subject to per-source caps.

    Each pass redistributes the excess. This only raises the result, so capped sources stay capped.
    """
    size_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * size_per_weight > size_cap
        aggregates = F.sum(F.when(is_capped, size_cap)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_size, uncapped_weight = sources.agg(*aggregates).first()
        next_estimate = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate
