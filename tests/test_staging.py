"""Test staging from raw downloads to dated prices, using hand-checked synthetic responses."""

from __future__ import annotations

import random
import re
from datetime import date, timedelta

import pytest

from pricetrail.releases.queries import refused_downloads
from pricetrail.staging import queries
from pricetrail.staging.facts import with_line_stats
from pricetrail.staging.layout import is_staged, month_at, with_layout
from pricetrail.staging.lines import split_lines
from tests.support.office import (
    DECEMBER,
    FEBRUARY,
    INDEX_LABELS,
    JANUARY,
    LABELS,
    SPECIES_LABELS,
    Office,
    index_months,
    csv_line,
    months,
    quarters,
    quote_labels,
)
from tests.support.results import rows, table

JANUARY_2018 = (2018 - 1970) * 12


def test_catalog_keeps_earliest_valid_download_and_ranks_by_release_time(
    spark, tmp_path
):
    office, hour = Office(), timedelta(hours=1)
    may_header = quote_labels(*LABELS, "2025 May")
    june_header = quote_labels(*LABELS, "2025 June")
    office.download("T", JANUARY, "<html>busy</html>", JANUARY)
    office.download("T", JANUARY, june_header, JANUARY + 2 * hour)
    office.download("T", JANUARY, may_header, JANUARY + hour)
    office.download("T", DECEMBER, june_header, FEBRUARY)
    office.download("T", FEBRUARY, None, FEBRUARY)
    office.download(
        "T", FEBRUARY, quote_labels("Commodity", "Geolocation", "2025 May"), FEBRUARY
    )
    input_dir = office.write(tmp_path)

    catalog_df = queries.snapshot_catalog(spark, input_dir)
    assert rows(catalog_df, "snapshot_rank", "released_at", "kind", "header_line") == [
        (1, JANUARY, "retail", may_header),
        (2, DECEMBER, "retail", june_header),
    ]
    assert rows(
        refused_downloads(spark, input_dir), "download_id", "reason", "recovered"
    ) == [
        (1, "not_a_table", True),
        (5, "empty", False),
        (6, "other_layout", False),
    ]


@pytest.mark.parametrize(
    "kind, names, is_usual, expected",
    [
        (
            "retail",
            [*LABELS, *months(2018, 2019)[:15]],
            True,
            [*range(12), None, 12, 13],
        ),
        ("cpi", [*INDEX_LABELS, *index_months(2018)], True, [*range(12), None]),
        (
            "farmgate",
            [*SPECIES_LABELS, *quarters(2018, 2019)[:6]],
            True,
            [0, 3, 6, 9, None, 12],
        ),
        ("farmgate", [*LABELS, "2018 Quarter 1"], False, [None]),
        ("retail", [*LABELS, *months(2018, 2020)[:14]], False, [*range(12), None, 24]),
        (
            "retail",
            [*LABELS, "2018 March", "2018 January", "2018 March"],
            False,
            [2, 0, 2],
        ),
        ("retail", [*LABELS, "2018 January", "2018 Feb"], False, [0, None]),
    ],
)
def test_maps_each_cell_to_its_header_month(spark, kind, names, is_usual, expected):
    catalog_df = table(
        spark, "kind string, header_line string", (kind, quote_labels(*names))
    )
    month_expr = f"if({is_staged()}, {month_at()} - {JANUARY_2018}, NULL)"
    result_df = with_layout(catalog_df).selectExpr(
        "odd_month_nos IS NULL",
        f"transform(sequence(0, cell_count - 1), nth -> {month_expr})",
    )
    assert tuple(result_df.first()) == (is_usual, expected)


def test_valid_line_requires_two_quoted_labels_and_one_unquoted_cell_per_period(spark):
    valid = {
        '"..Süd","7"" LEEK, 𠮷",1,..': ("..Süd", '7" LEEK, 𠮷', "1,.."),
        '"",""",""",,': ("", '","', ","),
    }
    malformed = [
        "",
        '"a","b",1',
        '"a","b",1,2,3',
        '"a","b"x,1,2',
        '"a","b",1,"2"',
        'a,"b",1,2',
    ]
    schema = "line_text string, cell_count int, place_is_second boolean"
    df = split_lines(
        table(spark, schema, *((text, 2, False) for text in [*valid, *malformed]))
    )
    parsed_rows = df.where("cells IS NOT NULL").collect()
    assert {
        row.line_text: (row.place, row.commodity, row.cells) for row in parsed_rows
    } == valid


def test_combines_farmgate_layouts_into_one_panel(spark, tmp_path):
    office = Office().table("swapped", "farmgate", LABELS[::-1])
    office.table("fish", "farmgate", SPECIES_LABELS)
    crops = [
        csv_line("Bean", "..NORTH 1/", "0.00", "...", "1/"),
        csv_line("Bean", "....Hill", 1, 2, 3),
    ]
    office.release("swapped", JANUARY, [*LABELS[::-1], *months(2025)[:3]], crops)
    fish = [csv_line("TAVELORA", "..Carp", "x", "x", 7, "x", 99)]
    office.release("fish", JANUARY, [*SPECIES_LABELS, *quarters(2025)], fish)
    office.add("snapshot_lines", *office.rows["snapshot_lines"])

    panel_df = queries.stage_farmgate_prices(spark, office.write(tmp_path))
    assert rows(
        panel_df, "commodity", "geo_label", "month", "months_in_period", "price"
    ) == [
        ("Bean", "north", date(2025, 1, 1), 1, 0.0),
        ("Bean", "north", date(2025, 2, 1), 1, None),
        ("Carp", "tavelora", date(2025, 7, 1), 3, 7.0),
    ]


def retail_line_stats(spark, cell_strings, year_width=13):
    lines_df = table(
        spark, "line_no int, cells string", *enumerate(cell_strings)
    ).selectExpr(
        "*",
        "'retail' AS kind",
        f"{JANUARY_2018} AS first_month_no",
        "1 AS months_in_period",
        f"{year_width} AS year_width",
        "cast(NULL AS array<int>) AS odd_month_nos",
    )
    return rows(with_line_stats(lines_df), "line_no", "price_count", "last_month_no")


def test_price_count_excludes_missing_value_markers_averages_and_malformed_cells(spark):
    # Synthetic data: the last five cell values are deliberately malformed.
    values = [".", "..", "..", "7", "-0.50", "...", ".5", "5.", "", "x"]
    rng = random.Random(0)
    lines = [
        rng.choices(values[:limit], k=size)
        for limit in (2, 5, 10)
        for size in range(1, 42)
    ]

    def compute_expected_stats(cells):
        monthly = [cell for i, cell in enumerate(cells, start=1) if i % 13]
        price_offsets = [
            i for i, cell in enumerate(monthly) if re.fullmatch(r"-?\d+(\.\d+)?", cell)
        ]
        return len(price_offsets), (
            JANUARY_2018 + price_offsets[-1] if price_offsets else None
        )

    expected = [
        (i, *compute_expected_stats(cells)) for i, cells in enumerate([*lines, []])
    ]
    assert retail_line_stats(spark, [*map(",".join, lines), None]) == expected


def test_line_stats_skip_per_cell_month_calculation_for_standard_lines(spark):
    # Computing the month for any individual cell would divide by year_width=0 and fail.
    assert retail_line_stats(spark, ["1.5,..,2,."], year_width=0) == [
        (0, 2, JANUARY_2018 + 2)
    ]
