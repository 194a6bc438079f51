import csv
import io
import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from shelfline.functions.choice import weighted_choice
from shelfline.functions.dates import Period
from shelfline.functions.demand_factors import (
    seasonal_factor,
    trend_factor,
    weekday_factor,
)
from shelfline.functions.labels import model_letters, order_code, product_code
from shelfline.functions.measures import (
    decimal_ratio,
    exact,
    round_to_cents,
    trend_slope,
)


def evaluate(spark, *expressions) -> list:
    return list(spark.range(1).select(*expressions).first())


def test_period_bounds_are_inclusive():
    event = Period.of_event(date(2023, 11, 24), 4)
    assert (event.end, event.days) == (date(2023, 11, 28), 5)
    assert event.lookback(14) == Period(date(2023, 11, 10), date(2023, 11, 23))
    assert Period.after(date(2024, 12, 1), 30) == Period(
        date(2024, 12, 2), date(2024, 12, 31)
    )
    with pytest.raises(ValueError, match="cannot end"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_round_to_cents_rounds_half_to_even(spark):
    amounts = [
        round_to_cents(exact(amount)) for amount in (0.125, 0.135, -0.125, 0.12500001)
    ]
    assert evaluate(spark, *amounts) == [
        Decimal(text) for text in ("0.12", "0.14", "-0.12", "0.13")
    ]


def test_decimal_ratio_distinguishes_fractions_beyond_double_precision(spark):
    n = 10**10
    assert (n - 1) / n == n / (n + 1)
    smaller, larger = (
        decimal_ratio(lit(numerator), lit(numerator + 1), whole_digits=15)
        for numerator in (n - 1, n)
    )
    assert evaluate(spark, smaller < larger) == [True]


def test_trend_slope_of_constant_series_is_exactly_zero(spark):
    constant_df = spark.range(23).withColumn("amount", exact(1234567.89))
    assert constant_df.agg(trend_slope("id", "amount")).first()[0] == 0


def test_planning_factors(spark):
    factors = evaluate(
        spark,
        seasonal_factor(lit(date(2023, 8, 5)), lit("Laptops")),
        seasonal_factor(lit(date(2023, 11, 5)), lit("Mice")),
        seasonal_factor(lit(date(2023, 1, 5)), lit("Monitors")),
        weekday_factor(lit(date(2023, 1, 1))),
        weekday_factor(lit(date(2023, 1, 2))),
        trend_factor(lit(date(2027, 1, 1)), date(2023, 1, 1)),
    )
    assert factors == pytest.approx([1.32, 1.15, 0.75, 0.30, 1.05, 1.3**4])


def test_codes_are_zero_padded_but_not_truncated(spark):
    codes = evaluate(
        spark,
        order_code(lit(7)),
        order_code(lit(123456)),
        product_code(lit("vr"), lit(1234)),
    )
    assert codes == ["PO-00007", "PO-123456", "VR-1234"]


def test_model_letters_continue_past_z(spark):
    expected = {
        1: "A",
        26: "Z",
        27: "AA",
        52: "AZ",
        702: "ZZ",
        703: "AAA",
        16_384: "XFD",
        2**31 - 1: "FXSHRXW",
    }
    assert evaluate(
        spark, *[model_letters(lit(number)) for number in expected]
    ) == list(expected.values())


def test_weighted_choice_preserves_proportions_and_skips_zero_weights(spark):
    num_rows = 20_000
    weights = {"never": 0, "most": 6, "some": 3, "few": 1}
    counts = Counter(
        row[0]
        for row in spark.range(num_rows)
        .select(weighted_choice(["id"], weights))
        .collect()
    )
    assert counts["never"] == 0
    assert all(
        abs(counts[label] - num_rows * weight / 10) < 2 * math.sqrt(num_rows)
        for label, weight in weights.items()
    )
    with pytest.raises(ValueError, match="Weights"):
        weighted_choice(["id"], {"a": 0})
