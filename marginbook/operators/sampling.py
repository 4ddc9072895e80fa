"""Sampling and sketch-based estimates for audits and previews of very large trackers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING, get_line_columns
from marginbook.functions.money import or_zero
from marginbook.functions.months import year_of
from marginbook.operators.lines import deal_lines, unpivot_lines
from marginbook.operators.ranking import with_running_totals
from marginbook.operators.regions import with_total_rows
from marginbook.operators.statement import REGION_KEY

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Sized for about 0.5% standard error in distinct counts and under 0.1% in quantile rank.
_HLL_LG_CONFIG_K = 15
_QUANTILE_SKETCH_SIZE = 2000


def monetary_unit_sample(
    facts: DataFrame, line: str, num_draws: int = 100
) -> DataFrame:
    """Sample ``num_draws`` deals per view and year with probability proportional to size.

    Deals are sorted in a fixed order and their cumulative absolute value is split into
    ``num_draws`` equal intervals. The deal at each interval's midpoint is selected. Sampling is
    deterministic, so an auditor can reproduce it. A large deal may be selected more than once.
    """
    sort_cols = [F.asc_nulls_last("entity_id"), "month", "region", line]
    weighted_deals = (
        facts.groupBy(
            "view", year_of("month").alias("year"), "entity_id", "month", "region", line
        )
        .agg(F.sum(F.abs(line)).alias("length"))
        .where(F.col("length") > 0)
    )
    cumulative = with_running_totals(
        weighted_deals, ["view", "year"], sort_cols, length=F.col("length")
    )

    def count_draws_up_to(amount: Column) -> Column:
        total = F.col("total_length")
        return F.call_function("div", amount * (2 * num_draws) + total, total * 2).cast(
            "int"
        )

    first_draw = count_draws_up_to(F.col("running_length") - F.col("length")) + 1
    last_draw = count_draws_up_to(F.col("running_length"))
    draw = F.explode(F.sequence(first_draw, last_draw)).alias("draw")
    sample = cumulative.where(first_draw <= last_draw)
    return sample.select("view", "year", draw, "entity_id", "month", "region", line)


def preview_totals(
    sold: DataFrame,
    lines: Sequence[str],
    view: str = ACCOUNTING,
    fraction: float = 0.1,
    min_sample: int = 500,
    seed: int = 1,
) -> DataFrame:
    """Estimate yearly totals and their standard errors from a random sample stratified by year.

    Each year is sampled at ``fraction``, or at a higher rate if the expected sample size is below
    ``min_sample``. Statement lines are computed only for the sampled deals.
    """
    deals = sold.withColumnRenamed("invoice_year", "year")
    # One row per calendar year, so small enough to broadcast.
    yearly_counts = deals.groupBy("year").agg(F.count("*").alias("population_rows"))
    population = F.col("population_rows")
    sample_size = F.count("*")
    sample_rate = F.greatest(F.lit(fraction), min_sample / population)
    sample = deals.join(F.broadcast(yearly_counts), "year").where(
        F.rand(seed) < sample_rate
    )

    key_cols = ["year", "population_rows"]
    std_error = (
        population
        * F.stddev_samp("value")
        * F.sqrt((1 - sample_size / population) / sample_size)
    )
    return (
        unpivot_lines(deal_lines(sample, key_cols, lines, [view]), key_cols)
        .groupBy("year", "line", "population_rows")
        .agg(
            sample_size.alias("sample_rows"),
            (F.sum("value") * (population / sample_size)).alias("estimate"),
            or_zero(std_error).alias("standard_error"),
        )
    )


def estimate_distinct_homes(prepared: DataFrame) -> DataFrame:
    """Count rows (``units``) and estimate distinct ``homes`` per region and year, with totals.

    One HyperLogLog sketch is built per region and year, and the totals merge those sketches.
    """
    yearly_sketches = prepared.groupBy("region", "invoice_year").agg(
        F.count("*").alias("units"),
        F.hll_sketch_agg("entity_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    period = F.explode(F.array(F.col("invoice_year").cast("string"), F.lit("all")))
    return (
        with_total_rows(yearly_sketches.withColumn("period", period))
        .groupBy("region", "is_total", "period")
        .agg(
            F.sum("units").alias("units"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("homes"),
        )
    )


def estimate_quantiles(facts: DataFrame) -> DataFrame:
    """Count each line's non-zero values and estimate their quantiles, per region and in total."""
    sketch_size = _QUANTILE_SKETCH_SIZE
    sketch_exprs = (
        F.expr(
            f"kll_sketch_agg_double(nullif(double({line}), 0), {sketch_size}) AS {line}"
        )
        for line in get_line_columns(facts.columns)
    )
    regional_sketches = facts.groupBy("view", "region").agg(*sketch_exprs)
    quantile_exprs = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    )
    return (
        with_total_rows(
            unpivot_lines(regional_sketches, ["view", "region"], value="sketch")
        )
        .groupBy(*REGION_KEY, "line")
        .agg(F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
        .withColumn("items", F.kll_sketch_get_n_double("sketch"))
        .where(F.col("items") > 0)
        .select(*REGION_KEY, "line", "items", *quantile_exprs)
    )
