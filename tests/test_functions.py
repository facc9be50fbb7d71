"""Check SQL expressions against plain Python and hand-computed results."""

from __future__ import annotations

import itertools
import math
import random
import re
from datetime import date, datetime

import pytest

from pricetrail.functions import amounts, cells, periods, places, series
from tests.support.results import table

NUMBER_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]+)?")

# All short strings of the relevant characters, plus some that Java would parse as numbers.
CELLS = [
    *(
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("07.-", repeat=length)
    ),
    *(
        " 1",
        "1 ",
        "+1",
        "1e3",
        "1d",
        "0x1p1",
        "NaN",
        "Infinity",
        "٤",
        "1\n",
        "1/",
        "1.2.3",
    ),
]


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each input value of column ``x``."""

    def evaluate_expression(expression, data_type, inputs):
        df = table(spark, f"nth int, x {data_type}", *enumerate(inputs))
        return [row[1] for row in sorted(df.selectExpr("nth", expression).collect())]

    return evaluate_expression


@pytest.mark.parametrize("neighbour", ["1.5", "junk"], ids=["plain line", "dirty line"])
def test_parses_only_plain_decimal_numbers(evaluate, neighbour):
    lines = [f"{cell},{neighbour}" for cell in CELLS]
    numbers = [
        float(cell) if NUMBER_PATTERN.fullmatch(cell) else None for cell in CELLS
    ]
    positive = [number if number and number > 0 else None for number in numbers]
    assert evaluate(f"{cells.parse_cell_values('x')}[0]", "string", lines) == numbers
    assert (
        evaluate(
            f"{cells.parse_cell_values('x', positive_only=True)}[0]", "string", lines
        )
        == positive
    )


@pytest.mark.parametrize(
    "kind, marks", [("retail", {".", ".."}), ("cpi", {".", "..", "..."})]
)
def test_line_is_parseable_if_all_cells_are_numbers_or_missing_markers(
    evaluate, kind, marks
):
    lines = [line for cell in CELLS for line in (cell, f"1,{cell}", f"{cell},..")]
    expected = [
        all(x in marks or NUMBER_PATTERN.fullmatch(x) for x in line.split(","))
        for line in lines
    ]
    assert (
        evaluate(cells.all_cells_parseable("x", f"'{kind}'"), "string", lines)
        == expected
    )


def test_long_lines_do_not_overflow_regex_stack(evaluate):
    long_line = "1.5,..," * 50_000 + "2"
    assert evaluate(cells.all_cells_parseable("x", "'cpi'"), "string", [long_line]) == [
        True
    ]
    label = '"' + 'a""' * 100_000 + '"'
    assert evaluate(cells.extract_leading_labels("x", 1), "string", [label + ",1"]) == [
        label
    ]


def test_nonpositive_prefilter_has_no_false_negatives(evaluate):
    nonpositive_cells = [
        cell for cell in CELLS if NUMBER_PATTERN.fullmatch(cell) and float(cell) <= 0
    ]
    lines = [line for cell in nonpositive_cells for line in (f"{cell},5", f"5,{cell}")]
    assert all(evaluate(cells.may_contain_nonpositive("x"), "string", lines))


def test_indent_maps_to_geo_level(evaluate):
    labels = ["A.", "..B", "....St. C", ".D", "......E"]
    levels = evaluate(
        places.indent_to_geo_level(places.indent_width("x")), "string", labels
    )
    assert levels == ["national", "region", "province", None, None]


def test_strips_only_trailing_footnote_marker(evaluate):
    labels = ["North 1/", "North \t12/", "North1/", "North 1/ ", "1/ North "]
    expected = ["North", "North", "North1/", "North 1/", "1/ North"]
    assert evaluate(places.strip_footnote("x"), "string", labels) == expected


def test_month_numbers_round_trip(evaluate):
    days = [date(1900, 2, 28), date(1969, 12, 31), date(1970, 1, 1), date(2026, 1, 15)]
    months = evaluate(
        periods.month_number_to_date(periods.month_number("x")), "date", days
    )
    assert months == [day.replace(day=1) for day in days]


def test_release_timestamps_round_trip(evaluate):
    timestamps = [datetime(2026, 1, 6, 9, 2, 17)]
    format_expr = periods.format_release_timestamp("x")
    assert evaluate(format_expr, "timestamp_ntz", timestamps) == ["20260106T090217"]
    assert (
        evaluate(
            periods.parse_release_timestamp(format_expr), "timestamp_ntz", timestamps
        )
        == timestamps
    )


def test_invalid_or_malformed_iso_timestamps_parse_to_null(evaluate):
    inputs = [
        "2026-02-30T00:00:00",
        "2026-01-06T24:00:00",
        "2026-01-06 09:02:17",
        "2026-1-6",
        None,
    ]
    assert evaluate(periods.parse_iso_timestamp("x"), "string", inputs) == [None] * len(
        inputs
    )


def test_rounding_is_half_to_even(evaluate):
    values = [0.5, 1.5, 2.5, -2.5, 2.51, math.nan, None]
    assert evaluate(amounts.round_to_int("x"), "double", values) == [
        0,
        2,
        2,
        -2,
        3,
        None,
        None,
    ]


def test_clip_preserves_null(evaluate):
    clipped = evaluate(amounts.clip("x", "0", "10"), "double", [-1.0, 4.0, 11.0, None])
    assert clipped == [0, 4, 10, None]


def test_exceeds_with_tolerance_ignores_floating_point_error(evaluate):
    values = [1 + 1e-15, 1 + 1e-9, 0.9]
    assert evaluate(amounts.exceeds_with_tolerance("x", "1"), "double", values) == [
        False,
        True,
        False,
    ]


def test_largest_remainder_preserves_total_and_breaks_ties_by_position(evaluate):
    rng = random.Random(3)
    inputs = [[10.5, 20.5, 69.0], [-0.25, 50.5, 49.75]]
    inputs += [[rng.uniform(-20, 80) for _ in range(3)] for _ in range(200)]
    exprs = amounts.largest_remainder(
        ["x[0]", "x[1]", "x[2]"], "rint(x[0] + x[1] + x[2])", 9
    )
    actual = evaluate(f"array({', '.join(exprs)})", "array<double>", inputs)
    assert actual[:2] == [[11, 20, 69], [0, 50, 50]]
    for exact, rounded in zip(inputs, actual):
        assert sum(rounded) == round(sum(exact))
        assert all(
            abs(value - rounded_value) < 1
            for value, rounded_value in zip(exact, rounded)
        )


def test_overlay_is_order_independent_and_nulls_ambiguous_months(spark):
    def make_series(start, prices, level):
        return series.new_series(
            str(start), f"array({prices})", f"struct('{level}' AS geo_level)"
        )

    parts_df = spark.sql(f"""SELECT explode(array(struct(
            {make_series(10, "1, 2, NULL", "a")} AS a,
            {make_series(11, "2, 3", "b")} AS b,
            {make_series(11, "9, NULL, NULL, 5", "c")} AS c
        ))) AS part""")
    for first, second, third in itertools.permutations(["part.a", "part.b", "part.c"]):
        partial_df = parts_df.selectExpr(
            "part", f"{series.overlay(first, second)} AS two"
        )
        (merged,) = partial_df.selectExpr(series.overlay("two", third)).first()
        assert (merged.start, merged.prices) == (10, [1, None, 3, None, 5])
        assert merged.counts == [1, 3, 1, 0, 1]
        assert [merged.origins[i].geo_level for i in (0, 2, 4)] == ["a", "b", "c"]
