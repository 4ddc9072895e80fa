import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from marginbook.functions import money, text
from marginbook.operators.drill import format_items


def parse_amounts_both_ways(spark, values, dtype):
    df = spark.createDataFrame([(value,) for value in values], f"raw {dtype}")
    rows = df.selectExpr(
        money.amount_sql("raw", dtype), money.fixed_point_sql("raw", dtype)
    ).collect()
    assert all(
        fixed_point == (None if amount is None else amount * 10000)
        for amount, fixed_point in rows
    )
    return [amount for amount, _ in rows]


def test_parses_numeric_strings_to_four_decimal_places(spark):
    expected = {
        " 950 ": "950",
        "1.250E+03": "1250",
        "+.5": "0.5",
        "7.": "7",
        "-0.00005": "-0.0001",
        "0e99": "0",
        "1e-999999999": "0",
        "99999999999999.9999": "99999999999999.9999",
    }
    assert parse_amounts_both_ways(spark, expected, "string") == list(
        map(Decimal, expected.values())
    )


def test_invalid_amounts_parse_to_null(spark):
    # Synthetic examples of invalid manual input in amount fields.
    invalid_values = [
        None,
        "",
        " ",
        "N/A",
        "1,250.00",
        "$900",
        "NaN",
        "inf",
        "1e14",
        "1d",
        "5\n",
        "１２",
        ".",
    ]
    assert set(parse_amounts_both_ways(spark, invalid_values, "string")) == {None}
    assert set(
        parse_amounts_both_ways(
            spark, [None, math.nan, math.inf, 1e14, -1e300], "double"
        )
    ) == {None}


def test_doubles_are_rounded_from_their_decimal_representation(spark):
    rng = random.Random(3)
    values = [0.00005, -0.00015, 2.67505, 0.1 + 0.2, -0.0, 99999999999.99995, 9.9e13]
    for _ in range(3000):
        value = rng.uniform(-1, 1) * 10 ** rng.randint(0, 13)
        values.append(round(value, rng.randint(0, 6)))
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for value in values
    ]
    assert parse_amounts_both_ways(spark, values, "double") == expected


def test_numeric_strings_parse_exactly_regardless_of_digit_count(spark):
    rng = random.Random(4)
    values = [
        "99999999999.9999",
        "-99999999999.9999",
        "100000000000.0001",
        "-0",
        "0.00005",
    ]
    for _ in range(3000):
        scale = rng.randint(0, 6)
        unscaled = rng.randrange(10 ** (rng.randint(1, 13) + scale))
        values.append(f"{Decimal(unscaled * rng.choice([1, -1])).scaleb(-scale):f}")
    expected = [
        Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP) for value in values
    ]
    assert parse_amounts_both_ways(spark, values, "string") == expected


def test_split_sums_stay_exact_beyond_bigint_range(spark):
    fixed_point_values = [10**18 - 1] * 500 + [-(10**17) - 7] * 30 + [3]
    df = spark.createDataFrame(enumerate(fixed_point_values), "n int, t long")
    partial_sums_df = df.groupBy(F.col("n") % 4).agg(
        F.expr(money.sum_fixed_point_sql("t")).alias("s")
    )
    total = partial_sums_df.selectExpr(
        money.split_sum_to_amount_sql(money.merge_sums_sql("s"))
    ).first()[0]
    assert total * 10000 == sum(fixed_point_values)


def test_equal_fractions_give_equal_ratios(spark):
    def ratio(numerator, denominator):
        return money.ratio(F.lit(Decimal(numerator)), F.lit(Decimal(denominator)))

    row = (
        spark.range(1)
        .select(
            ratio("0.10", "0.30"),
            ratio("1.00", "3.00"),
            ratio("1", "0"),
            ratio("0", "-5"),
        )
        .first()
    )
    assert row[0] == row[1]
    assert row[2] is None
    assert math.copysign(1, row[3]) == 1


def test_formatting_rounds_ties_away_from_zero_and_avoids_negative_zero(spark):
    def decimal_lit(value):
        return F.lit(value).cast(money.CELL_VALUE_TYPE)

    cases = [
        (text.format_thousands(decimal_lit("1234250")), "1,234.3"),
        (text.format_thousands(decimal_lit("-50")), "-0.1"),
        (text.format_thousands(decimal_lit("-40")), "0.0"),
        (text.format_integer(decimal_lit("-5677.50")), "-5,678"),
        (text.format_integer(decimal_lit("-0.49")), "0"),
        (text.format_percent(decimal_lit("1234"), decimal_lit("10000")), "12.3%"),
        (text.format_percent(decimal_lit("1"), decimal_lit("-2000")), "-0.1%"),
        (
            text.format_percent(
                decimal_lit("1e15"), decimal_lit("2000000000000000000.01")
            ),
            "0.0%",
        ),
        (text.format_quotient(decimal_lit("5"), F.lit(2)), "3"),
        (
            text.fill_null_with_dash(
                text.format_percent(decimal_lit("1"), decimal_lit("0"))
            ),
            "—",
        ),
    ]
    row = spark.range(1).select(*(column for column, _ in cases)).first()
    assert list(row) == [expected for _, expected in cases]


def test_only_near_ties_and_large_ratios_fall_back_to_decimal_division(spark):
    estimates_df = spark.createDataFrame(
        [(2.3,), (2.7,), (2.5,), (2.499999,), (1e12,)], "x double"
    )
    rounded = [
        n
        for (n,) in estimates_df.select(
            text._round_if_unambiguous(F.col("x"))
        ).collect()
    ]
    assert rounded == [2, 3, None, None, None]


def test_item_formatting_is_exact_at_any_magnitude_and_codegen_fits_jit_limit(
    spark, capsys
):
    rng, pairs = random.Random(6), [(10**25, 1), (-1, 10**9)]
    for _ in range(500):
        unit, odd_factor = rng.randint(1, 10 ** rng.randint(0, 18)), rng.randrange(
            -999, 999, 2
        )
        pairs += [
            (odd_factor * unit + offset, 2000 * unit)
            for offset in (-1, 0, 1, rng.randint(0, unit))
        ]
    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in pairs
    ]
    df = spark.createDataFrame(
        rows, f"value {money.CELL_VALUE_TYPE}, revenue {money.CELL_VALUE_TYPE}"
    )
    items_df = format_items(df.withColumn("line_total", F.col("revenue")))

    for (numerator, denominator), item in zip(pairs, items_df.collect(), strict=True):
        tenths = math.floor(
            Fraction(1000 * abs(numerator), denominator) + Fraction(1, 2)
        )
        assert (
            item.line_share_text
            == f"{'-' * (numerator < 0)}{tenths // 10}.{tenths % 10}%"
        )
        assert item.value_text == f"{int(item.value.quantize(1, ROUND_HALF_UP)):,}"
    items_df.explain("codegen")
    assert (
        int(re.search(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)[1]) <= 8000
    )
