"""Data quality checks on the tracker. The statement treats invalid amounts as zero and counts every
row, so bad source data never fails it; these operators report the problems."""

from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING, FALLBACK_COSTS
from marginbook.functions.money import (
    amount,
    amount_sql,
    or_zero,
    split_sum_to_amount_sql,
    sum_fixed_point_sql,
    fixed_point_sql,
)
from marginbook.operators.joins import LookupTable
from marginbook.operators.lines import FACT_KEY, deal_lines
from marginbook.sources.schemas import (
    COST_COLUMNS,
    PAIRED_COSTS,
    PRICE_COLUMNS,
    TRACKER,
)
from marginbook.sources.tables import require_columns

#: Maps each rule name to the SQL predicate that matches violating rows.
RULES = {
    "null_id": "entity_id IS NULL",
    "repeated_id": "_rows_with_id > 1",
    "null_region": "region IS NULL",
    "sold_without_price": "invoice_date IS NOT NULL AND coalesce(_sale_price, 0) = 0",
    "missing_buy_price": "_buy_price IS NULL",
    "fee_is_whole_price": "_sale_price IS NOT NULL AND _sale_price_ex_fee IS NULL",
    "negative_fee": "_sale_price < _sale_price_ex_fee",
    "sold_before_bought": "invoice_date < purchase_deed_date",
    "unreadable_cost": "_has_unreadable_cost",
}


def _estimate_columns(prefix: str) -> tuple[str, ...]:
    return tuple(f"{cost}_est" for cost in PAIRED_COSTS if cost.startswith(prefix))


#: Maps each source subtotal column to the component columns it is expected to sum.
SOURCE_SUBTOTALS = {
    "est_total_remodel": (
        "remodel_upgrades_est",
        "remodel_paint_est",
        "remodel_repairs_est",
    ),
    "acc_total_remodel": ("remodel_booked_acc", "remodel_prep_acc"),
    "est_total_seller": _estimate_columns("seller_"),
    "est_total_buyer": (*_estimate_columns("buyer_"), "certificates_quote"),
    "est_total_holding": _estimate_columns("holding_"),
}


def find_rule_violations(tracker: DataFrame) -> DataFrame:
    """Return the rows that violate any of the :data:`RULES`, with a ``broken_rules`` array."""
    require_columns(tracker, TRACKER.names)
    id_counts = tracker.groupBy("entity_id").agg(
        F.count("entity_id").alias("_rows_with_id")
    )
    joined = LookupTable(id_counts.where(RULES["repeated_id"])).join_to(
        tracker, ["entity_id"], "left"
    )

    dtypes = dict(tracker.dtypes)
    price_exprs = (
        f"{amount_sql(name, dtypes[name])} AS _{name}" for name in PRICE_COLUMNS
    )
    # NaN sorts last, so if any double is invalid, the one with the largest magnitude is too.
    abs_exprs = [f"abs({name})" for name in COST_COLUMNS if dtypes[name] == "double"]
    cost_dtypes = {f"array_max(array({', '.join(abs_exprs)}))": "double"}
    cost_dtypes |= {
        name: dtypes[name] for name in COST_COLUMNS if dtypes[name] != "double"
    }
    has_invalid_cost = " OR ".join(
        f"{cost} IS NOT NULL AND {amount_sql(cost, dtype)} IS NULL"
        for cost, dtype in cost_dtypes.items()
    )
    violations = F.array_compact(
        F.array(*(F.when(F.expr(sql), rule) for rule, sql in RULES.items()))
    )
    return (
        joined.selectExpr(
            "*", *price_exprs, f"{has_invalid_cost} AS _has_unreadable_cost"
        )
        .withColumn("broken_rules", violations)
        .where(F.size("broken_rules") > 0)
        .selectExpr(*(f"`{name}`" for name in tracker.columns), "broken_rules")
    )


def count_rule_violations(violations: DataFrame) -> DataFrame:
    """Count ``failing_rows`` per ``rule``, including rules with no violations."""
    counts = (
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in RULES
    )
    return violations.agg(*counts).unpivot([], list(RULES), "rule", "failing_rows")


def audit_amounts(tracker: DataFrame) -> DataFrame:
    """Return each money column's total and its null, invalid, zero, negative and positive counts."""
    columns = [*PRICE_COLUMNS, *COST_COLUMNS]
    require_columns(tracker, columns)
    get_dtype = dict(tracker.dtypes).get
    unpivoted_dfs = (
        tracker.unpivot([], list(names), "column_name", "raw").selectExpr(
            "column_name",
            "raw IS NULL AS absent",
            f"{fixed_point_sql('raw', dtype)} AS ticks",
        )
        for dtype, names in groupby(sorted(columns, key=get_dtype), get_dtype)
    )
    # Null placeholder rows keep every column in the report when the tracker is empty.
    names = tracker.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(columns))
    )
    placeholders = names.selectExpr("*", "NULL", "NULL")
    scaled_amount = F.col("ticks")
    return (
        reduce(DataFrame.union, [*unpivoted_dfs, placeholders])
        .groupBy("column_name")
        .agg(
            F.count_if("absent").alias("null_rows"),
            F.count_if(~F.col("absent") & scaled_amount.isNull()).alias(
                "unreadable_rows"
            ),
            F.count_if(scaled_amount == 0).alias("zero_rows"),
            F.count_if(scaled_amount < 0).alias("negative_rows"),
            F.count_if(scaled_amount > 0).alias("positive_rows"),
            or_zero(
                F.expr(split_sum_to_amount_sql(sum_fixed_point_sql("ticks")))
            ).alias("total"),
        )
    )


def unpivot_cost_pairs(deals: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot to one row per deal and paired cost (``line``), with ``estimate`` and ``booked``."""
    dtypes = dict(deals.dtypes)

    def build_row_sql(cost: str) -> str:
        amounts = (
            amount_sql(name, dtypes[name]) for name in (f"{cost}_est", f"{cost}_acc")
        )
        return f"'{cost}', {', '.join(amounts)}"

    stack_sql = (
        f"stack({len(PAIRED_COSTS)}, {', '.join(map(build_row_sql, PAIRED_COSTS))})"
    )
    return deals.selectExpr(*keep_cols, f"{stack_sql} AS (line, estimate, booked)")


def estimate_coverage(sales: DataFrame) -> DataFrame:
    """Count deals with an estimate, only a booked amount, or neither, per month and paired cost.

    Where ``falls_back`` is false, the booked-only amount is missing from the synthetic view.
    """
    booked_only = F.when(F.col("estimate").isNull(), F.col("booked"))
    return (
        unpivot_cost_pairs(sales, "month")
        .groupBy("month", "line")
        .agg(
            F.count("estimate").alias("estimate_rows"),
            F.count(booked_only).alias("booked_only_rows"),
            F.count_if(F.coalesce("estimate", "booked").isNull()).alias("neither_rows"),
            or_zero(F.sum(booked_only)).alias("booked_only_amount"),
            F.col("line").isin(*FALLBACK_COSTS).alias("falls_back"),
        )
    )


def check_source_subtotals(sales: DataFrame) -> DataFrame:
    """Reconcile each source subtotal against the sum of its components, summarized by month."""
    differences = [
        (
            amount(sales, name) - sum(or_zero(amount(sales, col)) for col in components)
        ).alias(name)
        for name, components in SOURCE_SUBTOTALS.items()
    ]
    return (
        sales.unpivot("month", differences, "subtotal", "gap")
        .where(F.col("gap").isNotNull())
        .groupBy("subtotal", "month")
        .agg(
            F.count("*").alias("compared_rows"),
            F.count_if(F.expr("abs(gap) > 0.01")).alias("mismatched_rows"),
            F.sum("gap").alias("net_gap"),
            F.max(F.abs("gap")).alias("largest_gap"),
        )
    )


def audit_repeated_homes(deals: DataFrame) -> DataFrame:
    """Report homes that the statement counts more than once, with the likely cause (``kind``).

    ``kind`` is ``copy`` if all of a home's rows are exact duplicates, ``credited`` if any has
    negative revenue, and ``reinvoiced`` otherwise.
    """
    duplicate_ids = (
        deals.groupBy("entity_id").count().where(F.col("count") > 1).drop("count")
    )
    duplicates = LookupTable(duplicate_ids).join_to(deals, ["entity_id"], "left_semi")
    versions = duplicates.groupBy(*deals.columns).agg(F.count("*").alias("copies"))
    lines = ["revenue", "contribution_margin"]
    kind = (
        F.when(F.count("*") == 1, "copy")
        .when(F.min("revenue") < 0, "credited")
        .otherwise("reinvoiced")
    )
    return (
        deal_lines(versions, [*FACT_KEY, "copies"], lines, [ACCOUNTING])
        .groupBy("entity_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("region").alias("n_regions"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            *(F.sum(F.col(line) * F.col("copies")).alias(line) for line in lines),
            kind.alias("kind"),
        )
    )
