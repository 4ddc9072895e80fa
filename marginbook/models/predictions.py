"""Predict a deal's loss risk and remodeling cost.

Each model is trained on the months before a test period and also scores that period, so it can be
evaluated on held-out deals. Categorical features are hashed, which keeps the model size fixed
regardless of the number of regions and lenders.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginbook.chart import ACCOUNTING
from marginbook.functions.money import amount, or_zero
from marginbook.functions.months import month_of
from marginbook.operators.lines import deal_lines
from marginbook.sources.schemas import REMODEL_ESTIMATES
from marginbook.sources.scratch import materialize

_RISK_CATEGORIES = ("region", "deal_type", "fee_flag", "lender")
_RISK_PRIOR_PRECISION = 8.0
_MAX_LOG_AMOUNT = 32.0


def risk_features(deals: DataFrame) -> dict[str, Column]:
    """Build the loss model's features, using only data available at purchase time.

    All coefficients share one L2 penalty, so numeric features are scaled to have effects of about
    one. Rare categories are then shrunk towards the average rather than overfitted to a few deals.
    """
    price = _positive_or_null(deals, "buy_price")
    remodel_estimate = sum(
        or_zero(_positive_or_null(deals, name)) for name in REMODEL_ESTIMATES
    )
    years = F.datediff("purchase_deed_date", F.lit("2025-01-01")) / 365.25
    return {
        **{f"x_{name}": F.coalesce(name, F.lit("(none)")) for name in _RISK_CATEGORIES},
        **_with_missing_indicator("price", F.log(price / 1e6)),
        **_with_missing_indicator("bought", F.when(F.abs(years) < 25, years)),
        "x_works": F.least(or_zero(remodel_estimate / price), F.lit(0.3)) * 20,
        "x_credit_note": (or_zero(amount(deals, "buy_price")) < 0).cast("double") * 3,
    }


def score_loss_risk(
    deals: DataFrame, test_months: Sequence[str], model_path: str
) -> DataFrame:
    """Fit a logistic regression for loss risk, save it to a new path, then reload it and score.

    Returns the deals sold in the test months and the unsold ones (see ``split``), each with its
    ``risk`` and, where known, ``is_loss``.
    """
    features = risk_features(deals)
    is_sold = F.col("invoice_date").isNotNull()
    is_test_month = month_of("invoice_date").isin(list(test_months))
    split = F.when(~is_sold, "unsold").when(is_test_month, "test").otherwise("train")
    features_df = deals.withColumns({**features, "split": split})
    keep_cols = ["entity_id", "invoice_date", "split", *features]
    margins = deal_lines(features_df, keep_cols, ["contribution_margin"], [ACCOUNTING])
    is_loss = F.when(is_sold, F.col("contribution_margin") < 0)
    dataset = materialize(margins.select(*keep_cols, is_loss.alias("is_loss")))

    # One featureless row per class keeps the fit defined when the training data has only one class.
    pseudo_rows = deals.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label")
    )
    labelled_df = dataset.where("split = 'train'").withColumn(
        "label", F.col("is_loss").cast("long")
    )
    train_df = labelled_df.unionByName(pseudo_rows, allowMissingColumns=True)
    reg_param = _RISK_PRIOR_PRECISION / train_df.count()
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=2**12
        ),
        LogisticRegression(
            regParam=reg_param, standardization=False, tol=1e-4, maxIter=50
        ),
    ]
    Pipeline(stages=stages).fit(train_df).save(model_path)

    scored = PipelineModel.load(model_path).transform(dataset.where("split != 'train'"))
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return scored.select("entity_id", "invoice_date", "split", "is_loss", risk)


def predict_remodeling(deals: DataFrame, test_months: Sequence[str]) -> DataFrame:
    """Predict the booked remodeling cost for test deals and for all deals with no booking yet.

    The regression is fitted in log space, so it targets the typical booking and is less sensitive
    to order-of-magnitude entry errors. ``predicted`` is null only if the training set is empty.
    """
    estimates = {name: _positive_or_null(deals, name) for name in REMODEL_ESTIMATES}
    days = F.col("holding_days")
    features = {"x_region": F.col("region")}
    for name, value in {
        **estimates,
        "works": F.nullif(sum(map(or_zero, estimates.values())), F.lit(0.0)),
        "price": _positive_or_null(deals, "buy_price"),
        "days": F.when(days > 0, days),
    }.items():
        features |= _with_missing_indicator(name, F.log(value))

    booked = amount(deals, "remodel_booked_acc")
    is_test_month = F.col("month").isin(list(test_months))
    labelled_split = F.when(is_test_month, "test").otherwise("train")
    split = F.when(booked.isNull(), "accrue").when(booked > 0, labelled_split)
    keep_cols = ["entity_id", "month", "split", "booked"]
    features_df = deals.withColumns({**features, "split": split, "booked": booked})
    dataset = materialize(
        features_df.where(F.col("split").isNotNull()).select(*keep_cols, *features)
    )

    train_df = dataset.where("split = 'train'").withColumn("label", F.log("booked"))
    inference_df = dataset.where("split != 'train'")
    if train_df.isEmpty():
        return inference_df.select(
            *keep_cols, F.lit(None).cast("double").alias("predicted")
        )
    stages = [
        FeatureHasher(inputCols=list(features), outputCol="features", numFeatures=2**9),
        LinearRegression(regParam=1e-5, solver="normal"),
    ]
    scored = Pipeline(stages=stages).fit(train_df).transform(inference_df)
    predicted = F.exp(F.least("prediction", F.lit(_MAX_LOG_AMOUNT)))
    return scored.select(*keep_cols, F.round(predicted, 2).alias("predicted"))


def _positive_or_null(deals: DataFrame, column: str) -> Column:
    value = amount(deals, column).cast("double")
    return F.when(value > 0, value)


def _with_missing_indicator(name: str, value: Column) -> dict[str, Column]:
    """Zero-fill a feature and add a missing indicator so a linear model can learn to impute it."""
    return {f"x_{name}": or_zero(value), f"x_no_{name}": value.isNull().cast("double")}
