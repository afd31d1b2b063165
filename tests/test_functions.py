"""Tests for column expressions and date argument parsing."""

import csv
import math
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import col, lit, transform

from liftledger.functions import dates, scalars
from liftledger.functions.csv_fields import (
    matches_field_types,
    join_fields,
    line_pattern,
    split_fields,
    unquote,
)
from liftledger.functions.display import format_value
from liftledger.functions.distributions import chi2_sf, normal_cdf, t_two_sided
from liftledger.sources.tables import local_frame
from tests.builders import day


@pytest.fixture
def apply(spark):
    """Evaluate an expression of the column ``x`` on a list of values."""

    def evaluate(expression, data_type, values):
        df = local_frame(spark, [(value,) for value in values], {"x": data_type})
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def test_date_range_is_inclusive_and_defaults_to_one_day():
    assert dates.date_range("2024-02-28", "2024-03-01") == [day(59), day(60), day(61)]
    assert dates.date_range(day(3)) == [day(3)]


@pytest.mark.parametrize(
    "days",
    [
        ("2024-02-30",),
        ("01/02/2024",),
        (None,),
        ("2024-01-02", "2024-01-01"),
        (day(1), ""),
    ],
)
def test_invalid_date_ranges_are_rejected(days):
    with pytest.raises(ValueError):
        dates.date_range(*days)


def test_on_days_excludes_gaps_between_date_ranges(apply):
    days = [day(number) for number in range(1, 7)]
    selected = [day(5), day(1), day(2), day(2)]
    assert apply(dates.on_days("x", selected), "date", days) == [
        d in selected for d in days
    ]
    assert apply(dates.on_days("x", []), "date", days[:1]) == [False]


def test_time_bucket_uses_exact_floor_division(apply):
    micros = [0, -1, 59_999_999, -60_000_000, -60_000_001, 2**63 - 1, -(2**63)]
    assert apply(dates.time_bucket("x"), "bigint", micros) == [
        m // 60_000_000 for m in micros
    ]


def test_month_boundaries_use_utc(apply):
    times = [
        datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2025, 1, 1, tzinfo=UTC),
    ]
    assert apply(dates.utc_month("x"), "timestamp", times) == [202412, 202501]


def test_day_labels(apply):
    start = lit(date(2025, 1, 23))
    assert apply(dates.day_label(start, "x"), "int", [3]) == ["D3 – 2025-01-26"]
    assert apply(dates.day_label(start, "x", short=True), "int", [3]) == ["D3 – Jan 26"]


def test_log_bucket_is_monotonic_across_double_range(apply):
    values = [-1.7e308, -2.0, -1.0, -5e-324, 0.0, 5e-324, 0.5, 1.0, 1.1, 1.7e308]
    buckets = apply(scalars.log_bucket("x", 32), "double", values)
    assert buckets == sorted(set(buckets))


def test_normalizes_ids_and_lists(apply):
    texts = ["45.0", "-7", "9007199254740993.0", "1.5", " 7", "", None]
    expected = [45, -7, 9007199254740993, None, None, None, None]
    assert apply(scalars.normalize_id("x"), "string", texts) == expected
    assert apply(
        scalars.join_list(scalars.split_list("x")), "string", ["0.0,  1.0"]
    ) == ["0, 1"]


def test_clip_and_logit_return_null_when_undefined(apply):
    clipped = scalars.clip(col("x"), lit(0.0), lit(1.0))
    assert apply(clipped, "double", [-1.0, 0.5, 3.0, None]) == [0.0, 0.5, 1.0, None]
    assert apply(scalars.logit(col("x")), "double", [0.5, 0.0, 1 - 1e-12]) == [
        0.0,
        None,
        None,
    ]


def test_distributions_match_their_closed_forms(apply):
    x, points = col("x"), [0.0, 0.3, 2.0, 9.0]
    closed_forms = [
        (normal_cdf(-x), lambda z: math.erfc(z / math.sqrt(2)) / 2),
        (t_two_sided(x, lit(1)), lambda t: 1 - 2 * math.atan(t) / math.pi),
        (t_two_sided(-x, lit(2)), lambda t: 1 - t / math.sqrt(2 + t * t)),
        (t_two_sided(x, lit(1e13)), lambda t: math.erfc(t / math.sqrt(2))),
        (chi2_sf(x, lit(2)), lambda statistic: math.exp(-statistic / 2)),
    ]
    for expression, formula in closed_forms:
        expected = [pytest.approx(formula(point), rel=1e-9, abs=0) for point in points]
        assert apply(expression, "double", [*points, None]) == [*expected, None]


def test_student_t_tail_is_continuous_at_approximation_threshold(apply):
    below, above = apply(t_two_sided(lit(2.5), col("x")), "double", [1e6, 1e6 + 0.001])
    assert below == pytest.approx(above, rel=1e-8)


def test_student_t_tail_preserves_precision_near_zero(apply):
    (p_value,) = apply(t_two_sided(col("x"), lit(900_000)), "double", [1e-6])
    assert 1 - p_value == pytest.approx(1e-6 * math.sqrt(2 / math.pi), rel=1e-6)


def test_tail_probabilities_are_zero_for_extreme_statistics(apply):
    x = col("x")
    for tail in (normal_cdf(-x), t_two_sided(x, lit(500)), chi2_sf(x, lit(3))):
        assert apply(tail, "double", [1e5, 1e12, 1e200]) == [0.0, 0.0, 0.0]


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        ("sum", {1234.5: "$1,234.50", -3.0: "$-3.00", None: "—"}),
        ("amount", {1234.5: "$1234.50"}),
        ("lift", {3.1: "+3.10%", -21.254: "-21.25%"}),
        ("p_value", {0.1234: "0.123", 0.00009: "<0.0001", 0.0001: "0.000", None: "—"}),
        ("probability", {0.8524: "85.2%"}),
    ],
)
def test_formats_values_for_display(apply, kind, texts):
    assert apply(format_value(col("x"), kind), "double", texts) == list(texts.values())


def test_csv_fields_round_trip(apply):
    rng = Random(1)
    texts = ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(900)]
    rows = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    rows.append(['",' * 20_000, "", "x"])
    lines = apply(join_fields(col("x")), "array<string>", rows)
    assert list(csv.reader(lines)) == rows
    assert apply(transform(split_fields(col("x")), unquote), "string", lines) == rows


def test_split_fields_returns_null_for_malformed_quoting(apply):
    # Intentionally malformed lines.
    lines = ['a"b,c', '"a,b', '"a"b,c', ' "a",b']
    assert apply(split_fields(col("x")), "string", lines) == [None] * len(lines)


def test_integers_must_fit_64_bits(apply):
    near_limit = [
        2**63 + sign * 10**power for sign in (-1, 0, 1) for power in range(19)
    ]
    numbers = [
        sign * number for sign in (1, -1) for number in [0, 7, 10**30, *near_limit]
    ]
    is_valid = matches_field_types(col("x"), line_pattern(lit(["bigint", "bigint"])))
    actual = apply(
        is_valid, "string", [f'{number},"{number:025d}.0"' for number in numbers]
    )
    assert actual == [-(2**63) <= number < 2**63 for number in numbers]
