"""Predict a deal's region from its costs.

Notaries, registries and brokers charge regional rates, some as flat fees and some as a share of
the price. A naive Bayes model of those fees can be fitted with one aggregation, and simply skips
a deal's missing costs.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginbook.functions.money import amount_sql, or_zero
from marginbook.operators.joins import LookupTable
from marginbook.policy import OTHER
from marginbook.sources.scratch import materialize

# Region-dependent features: absolute amounts, and costs as a share of the mapped price column.
_FLAT_FEES = (
    "buy_price",
    "certificates_quote",
    "seller_attorney",
    "seller_clg",
    "seller_certificates",
    "seller_mortgage_release",
    "buyer_file_opening",
    "buyer_appraisal",
    "buyer_loan_registration",
)
_PRICE_SHARES = {
    "seller_notary": "buy_price",
    "ext_commission_seller": "buy_price",
    "int_commission_seller": "buy_price",
    "buyer_notary": "sale_price",
    "buyer_income_tax": "sale_price",
    "ext_commission_buyer": "sale_price",
    "int_commission_buyer": "sale_price",
}

# A heavy-tailed Student's t likelihood keeps one mistyped cost from dominating the score.
_DEGREES_OF_FREEDOM = 3
# Weight, in deals, of the global prior that each region's moments are shrunk towards.
_PRIOR_SAMPLE_SIZE = 1
_MIN_VARIANCE = 1e-3
# Approximate model block size and maximum deals per batch. Each batch is scored against one block
# at a time, which bounds the size of the score matrix.
_BLOCK_BYTES = 2**16
_BATCH_DEALS = 2**14

_BLOCK_PREDICTION_SCHEMA = "score double, region string, evidence double"


def predict_regions(
    deals: DataFrame, test_months: Sequence[str], block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Predict the region of each unlabelled deal and of each labelled deal in the test months.

    ``confidence`` is the predicted region's posterior probability. Both are null if the training
    set is empty. Deals in the Other region have no usable label and are excluded.
    """
    labelled_split = F.when(F.col("month").isin(list(test_months)), "test").otherwise(
        "train"
    )
    split = F.when(F.col("raw_region").isNull(), "unlabelled").when(
        F.col("region") != OTHER, labelled_split
    )
    keep_cols = ["entity_id", "month", "split", "raw_region"]
    features = _log_fee_features(deals)
    # The explode splits the generated code into two methods small enough for the JVM to compile.
    split_df = deals.withColumn("split", F.explode(F.array(split))).where(
        "split IS NOT NULL"
    )
    features_df = split_df.select(
        *keep_cols, "region", F.array(*features).alias("tariffs")
    )
    dataset = materialize(
        features_df.withColumn("row", F.monotonically_increasing_id())
    )

    model = LookupTable(_fit(dataset.where("split = 'train'"), len(features)))
    inference_df = dataset.where("split != 'train'").drop("region")
    scored = (
        _score_in_blocks(inference_df, model, block_bytes)
        .groupBy("row", *keep_cols)
        .agg(
            F.max(F.struct("score", "region")).alias("best"),
            F.collect_list("evidence").alias("evidence"),
        )
    )
    normaliser = _sum_shifted_exp(F.sort_array("evidence"), F.col("best.score"))
    confidence = F.round(F.try_divide(F.lit(1.0), normaliser), 9).alias("confidence")
    return scored.select(
        *keep_cols, F.col("best.region").alias("predicted_region"), confidence
    )


def _log_fee_features(deals: DataFrame) -> list[Column]:
    """Build log fee features from the estimate, or else the booked amount; null if not positive."""
    dtypes = dict(deals.dtypes)

    def build_log_sql(name: str) -> str:
        columns = [
            column
            for column in (f"{name}_est", f"{name}_acc", name)
            if column in dtypes
        ]
        log_exprs = (f"ln({amount_sql(column, dtypes[column])})" for column in columns)
        return f"coalesce({', '.join(log_exprs)})"

    log_shares = (
        f"{build_log_sql(cost)} - {build_log_sql(price)}"
        for cost, price in _PRICE_SHARES.items()
    )
    return [F.expr(sql) for sql in (*map(build_log_sql, _FLAT_FEES), *log_shares)]


def _fit(train_df: DataFrame, n_features: int) -> DataFrame:
    """Compute per-region deal counts, and feature means and variances shrunk to the global ones."""

    def compute_moments(value: Column) -> Column:
        mean = or_zero(F.avg(value))
        variance = or_zero(F.var_pop(value))
        return F.struct(
            F.count(value).alias("n"), mean.alias("mean"), variance.alias("variance")
        )

    moments = F.array(
        *(compute_moments(F.col("tariffs")[index]) for index in range(n_features))
    )
    global_moments = train_df.agg(moments).scalar()
    region_stats = train_df.groupBy("region").agg(
        F.count("*").alias("deals"), moments.alias("own")
    )

    def shrink(field: str) -> Column:
        def weighted_mean(sample: Column, prior: Column) -> Column:
            return (sample.n * sample[field] + _PRIOR_SAMPLE_SIZE * prior[field]) / (
                sample.n + _PRIOR_SAMPLE_SIZE
            )

        return F.zip_with("own", "overall", weighted_mean)

    return region_stats.withColumn("overall", global_moments).select(
        "region",
        "deals",
        shrink("mean").alias("means"),
        shrink("variance").alias("variances"),
    )


def _score_in_blocks(
    deals: DataFrame, model: LookupTable, block_bytes: int
) -> DataFrame:
    """Score each deal against each block of the model's regions; there is usually only one block.

    Each output row has the block's best ``region``, its log ``score``, and the log-sum-exp of all
    the block's scores (``evidence``). Recent deals tend to be concentrated in a few files, so they
    are redistributed in batches.
    """
    n_blocks = max(math.ceil(model.n_bytes / block_bytes), 1)
    batch_id = F.expr(f"row DIV {_BATCH_DEALS}")
    block_ids = F.sequence(F.lit(0), F.lit(n_blocks - 1))
    batches = deals.select(
        batch_id.alias("batch"), F.explode(block_ids).alias("block"), "*"
    )
    blocks = LookupTable(
        model.table.withColumn("block", F.pmod(F.hash("region"), n_blocks))
    )
    replicated_blocks = blocks.join_to(
        materialize(batches.select("batch", "block").distinct()), ["block"]
    )
    schema = StructType(
        [*deals.drop("tariffs").schema, *StructType.fromDDL(_BLOCK_PREDICTION_SCHEMA)]
    )
    cogrouped = batches.groupBy("batch", "block").cogroup(
        replicated_blocks.groupBy("batch", "block")
    )
    return cogrouped.applyInArrow(_make_block_scorer(), schema)


def _make_block_scorer() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-block batch scorer as a closure, so executors do not need this package."""

    def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
        values = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(lists), -1)

    def score_batch(deals: pa.Table, regions: pa.Table) -> pa.Table:
        passthrough = deals.drop_columns(["batch", "block", "tariffs"])
        names = [*passthrough.column_names, "score", "region", "evidence"]
        if not len(regions):
            types = pa.float64(), pa.string(), pa.float64()
            return pa.table(
                [*passthrough.columns, *(pa.nulls(len(deals), t) for t in types)], names
            )

        # Ties go to the region name that sorts last, matching the tie-break across blocks.
        regions = regions.sort_by([("region", "descending")])
        means = to_matrix(regions["means"])
        variances = to_matrix(regions["variances"]) + _MIN_VARIANCE
        variance_products, kernel_products = np.ones((2, len(deals), len(regions)))
        for feature, mean, variance in zip(
            to_matrix(deals["tariffs"]).T, means.T, variances.T
        ):
            is_present = ~np.isnan(feature)
            distance = (feature[is_present, None] - mean) ** 2 / (
                variance * _DEGREES_OF_FREEDOM
            )
            # Features are logs of bounded amounts, so neither product can overflow or underflow.
            variance_products[is_present] *= variance
            kernel_products[is_present] *= 1 + distance

        neg_log_likelihood = (
            np.log(variance_products)
            + (_DEGREES_OF_FREEDOM + 1) * np.log(kernel_products)
        ) / 2
        scores = np.log(regions["deals"].to_numpy()) - neg_log_likelihood
        best_scores = scores.max(axis=1)
        log_evidence = best_scores + np.log(
            np.exp(scores - best_scores[:, None]).sum(axis=1)
        )
        best_regions = regions["region"].take(scores.argmax(axis=1))
        return pa.table(
            [*passthrough.columns, best_scores, best_regions, log_evidence], names
        )

    return score_batch


def _sum_shifted_exp(log_values: Column, shift: Column) -> Column:
    return F.aggregate(log_values, F.lit(0.0), lambda acc, x: acc + F.exp(x - shift))
