"""Detect likely data entry errors in costs: extra digits and batches booked with the wrong sign."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginbook.functions.money import fixed_point_sql
from marginbook.operators.lines import FACT_KEY
from marginbook.operators.quality import unpivot_cost_pairs
from marginbook.sources.schemas import BOOKED_COSTS


def find_tenfold_errors(
    prepared: DataFrame, min_ratio: int = 7, max_ratio: int = 14
) -> DataFrame:
    """Find costs whose booking and estimate differ about tenfold, suggesting an extra digit.

    ``larger`` names the higher amount, and ``excess`` is the overstatement if that amount is ten
    times too high.
    """
    low = F.least("estimate", "booked")
    high = F.greatest("estimate", "booked")
    larger = F.when(F.col("booked") > F.col("estimate"), "booked").otherwise("estimate")
    return (
        unpivot_cost_pairs(prepared, *FACT_KEY)
        .where((low > 0) & high.between(low * min_ratio, low * max_ratio))
        .withColumns({"larger": larger, "excess": high * F.expr("0.9")})
    )


def find_wrong_sign_spikes(
    sold: DataFrame, min_score: float = 4.0, min_negatives: int = 5
) -> DataFrame:
    """Compare each cost's monthly count of negative bookings with its rate in the other months.

    A few reversals are normal. ``score`` is the binomial z-score of the count, and ``is_burst``
    flags spikes that suggest a faulty upload rather than errors in individual deals.
    """
    dtypes = dict(sold.dtypes)
    booked_cols = [
        F.expr(fixed_point_sql(f"{cost}_acc", dtypes[f"{cost}_acc"])).alias(cost)
        for cost in BOOKED_COSTS
    ]
    monthly_counts = (
        sold.select("month", *booked_cols)
        .unpivot("month", list(BOOKED_COSTS), "line", "ticks")
        .groupBy("line", "month")
        .agg(
            F.expr("count_if(ticks != 0) AS bookings"),
            F.expr("count_if(ticks < 0) AS wrong"),
        )
        .where("bookings > 0")
    )
    bookings = F.col("bookings")
    negatives = F.col("wrong")
    window = Window.partitionBy("line")
    # Laplace smoothing keeps the baseline rate strictly between 0 and 1.
    base_rate = (F.sum(negatives).over(window) - negatives + 1) / (
        F.sum(bookings).over(window) - bookings + 2
    )
    z_score = (negatives - bookings * base_rate) / F.sqrt(
        bookings * base_rate * (1 - base_rate)
    )
    is_burst = (z_score >= min_score) & (negatives >= min_negatives)
    return monthly_counts.withColumns(
        {"usual_rate": base_rate, "score": z_score, "is_burst": is_burst}
    )
