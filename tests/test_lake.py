"""End-to-end lake tests: daily runs, the quality gate, SQL, serving datasets and the CLI."""

from __future__ import annotations

import re
import shutil
from datetime import date

import pytest

from pricetrail import cli
from pricetrail.plans import queries, views
from pricetrail.plans.build import DraftBuild, PublishedBuild
from pricetrail.plans.export import DATASETS, export_datasets
from pricetrail.registry import QUERIES
from pricetrail.serving import split
from pricetrail.sources.editions import EditionStore
from pricetrail.sources.marts import MARTS, MartStore
from pricetrail.sources.tables import Tables
from tests.support.office import (
    FEBRUARY,
    CLEAN_HEADER,
    csv_line,
    make_clean_lines,
    make_clean_office,
)
from tests.support.results import (
    ReferenceResults,
    assert_same_rows,
    rows,
    table,
    watching_plans,
)


@pytest.fixture(scope="module")
def lake(spark, tidy_tables, tmp_path_factory):
    """Publish a lake from the clean tables, with an as-of date that triggers a staleness warning."""
    root = tmp_path_factory.mktemp("lake")
    options = ["--tables", tidy_tables, "--lake", str(root), "--as-of", "2030-01-01"]
    assert cli.main(["refresh", *options]) == 0
    return root


@pytest.fixture(scope="module")
def spoilt_tables(tmp_path_factory):
    """Write the clean tables plus a February release with a synthetic truncated line."""
    office = make_clean_office().release(
        "R", FEBRUARY, CLEAN_HEADER, [*make_clean_lines(), '"TAVELORA","BE']
    )
    return office.write(tmp_path_factory.mktemp("spoilt"))


def test_warning_is_persisted_without_blocking_publish(spark, lake):
    assert set(MartStore(spark, str(lake)).versions()) == set(MARTS)
    (warning_path,) = lake.glob("checks/*/warn_stale_month")
    assert rows(spark.read.parquet(str(warning_path)), "months_behind") == [(49,)]


@pytest.mark.parametrize(
    "name",
    ["short_version", "mart_summary", "food_cards", "median_parts", "season_reading"],
)
def test_serving_queries_depend_only_on_published_marts(spark, tidy_tables, lake, name):
    result_df = QUERIES[name](spark, "/no/tables/here", lake=str(lake))
    assert_same_rows(result_df.toArrow(), ReferenceResults(tidy_tables)[name])


def test_raw_view_unions_columns_by_name(spark, lake):
    statement = """
        SELECT table_id, min(`2018 January`), min(`2018 Jan`), count(`Commodity Description`)
        FROM raw WHERE table_id IN ('P', 'R') GROUP BY ALL;"""
    result_df = views.query(spark, str(lake), statement)
    assert rows(result_df) == [("P", None, 100.0, 4), ("R", 25.0, None, 0)]


@pytest.mark.parametrize(
    "statement",
    ["SELECT '--;' AS x; -- note", "/* a */ -- b\n DESCRIBE SELECT '/*' AS `--;`;"],
)
def test_allows_leading_and_trailing_sql_comments(spark, tmp_path, statement):
    assert views.query(spark, str(tmp_path), statement).first()[0] == "--;"


def test_rejects_statement_before_creating_views(spark, tmp_path):
    with pytest.raises(views.RejectedStatementError):
        views.query(spark, str(tmp_path / "no lake"), "DROP VIEW shares")


def test_export_writes_all_datasets_without_modifying_marts(
    spark, lake, tidy_tables, tmp_path
):
    versions_before = MartStore(spark, str(lake)).versions()
    expected = ReferenceResults(tidy_tables)
    for name in ("public_claims.parquet", "basket_lines.parquet"):
        shutil.copytree(f"{tidy_tables}/{name}", tmp_path / name)
    path_args = [
        "--tables",
        str(tmp_path),
        "--lake",
        str(lake),
        "--out",
        str(tmp_path / "out"),
    ]
    assert cli.main(["export", *path_args]) == 0

    export_store = EditionStore(spark, str(tmp_path / "out"))
    for name in DATASETS:
        assert_same_rows(export_store.read(name).toArrow(), expected[name])
    assert MartStore(spark, str(lake)).versions() == versions_before


def test_export_computes_shared_rows_and_medians_once(
    spark, lake, tidy_tables, tmp_path
):
    plans = []
    with watching_plans(plans.append):
        export_datasets(
            PublishedBuild(Tables(spark, tidy_tables), str(lake)), str(tmp_path)
        )
    # One scan selects the latest rows, and the other reads only the most recent months.
    scans = re.findall(r"FileScan parquet \[[^\]]*is_latest#.*", "".join(plans))
    assert sorted(">= 2025-11-01" in scan for scan in scans) == [False, True]
    assert sum("rangepartitioning(measure#" in plan for plan in plans) == 2


def test_export_matches_standalone_queries_with_nulls_and_gaps(
    spark, untidy_tables, tmp_path
):
    tables = Tables(spark, untidy_tables)
    lake = f"{tmp_path}/lake"
    output_dir = f"{tmp_path}/out"
    DraftBuild(tables, lake).release()
    export_datasets(PublishedBuild(tables, lake), output_dir)
    for name in (
        "price_split",
        "typical_split",
        "newest_move",
        "food_cards",
        "short_version",
    ):
        standalone_df = QUERIES[name](spark, untidy_tables, lake=lake)
        assert_same_rows(
            EditionStore(spark, output_dir).read(name).toArrow(),
            standalone_df.toArrow(),
        )


def test_recent_months_filter_includes_lagging_region(spark):
    history = [
        ("ahead", 1, range(1, 9)),
        ("behind", 1, range(1, 6)),
        ("quarterly", 3, [1]),
    ]
    shares = table(
        spark,
        """staple string, geo_code string, months_in_period int, month date, is_latest boolean,
           farmer_share double""",
        *(
            (
                None,
                geo_code,
                months_in_period,
                date(2025, month, 1),
                month == max(months),
                month / 10,
            )
            for geo_code, months_in_period, months in history * 2
            for month in months
        ),
    )
    recent_df = split.filter_recent_months(shares, shares.where("is_latest"))
    assert min(rows(recent_df, "month")) == (date(2025, 4, 1),)
    assert rows(split.newest_move(recent_df)) == rows(split.newest_move(shares)) != []
    assert split.filter_recent_months(shares, shares.limit(0)).isEmpty()


def test_creates_only_referenced_views(spark, lake):
    session = spark.newSession()
    statement = "WITH few AS (FROM Growth SELECT staple) SELECT * FROM few ORDER BY 1 LIMIT 1 -- x"
    assert rows(views.query(session, str(lake), statement)) == [("Bean",)]
    assert [name for name in views.VIEWS if session.catalog.dropTempView(name)] == [
        "growth"
    ]


def test_views_support_describe_and_summarize(spark, lake):
    schema_df = views.query(spark, str(lake), "describe growth")
    assert ("change_only", "boolean") in rows(schema_df, "col_name", "data_type")
    summary = views.query(
        spark, str(lake), "SUMMARIZE SELECT then_months FROM verdicts"
    )
    assert dict(rows(summary))["max"] == "12"


@pytest.mark.parametrize(
    "statement",
    [
        "",
        "DROP VIEW shares",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP VIEW shares",
        "WITH x AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}' USING csv SELECT * FROM x",
        "FROM range(1) INSERT OVERWRITE DIRECTORY '{out}' USING csv SELECT *",
        "DESCRIBE INSERT OVERWRITE DIRECTORY '{out}' USING csv SELECT 1",
    ],
)
def test_rejects_write_statements(spark, lake, tmp_path, statement):
    with pytest.raises(views.RejectedStatementError):
        views.query(spark, str(lake), statement.format(out=tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_reports_status_via_exit_code(spark, lake, spoilt_tables, tmp_path):
    check_args = ["check", "--tables", spoilt_tables, "--out", str(tmp_path), "--only"]
    assert cli.main([*check_args, "warn_stale_month"]) == 0
    assert cli.main([*check_args, "snapshot_rejects"]) == cli.EXIT_BLOCKED
    assert rows(spark.read.parquet(f"{tmp_path}/snapshot_rejects"), "problem") == [
        ("bad_line",)
    ]
    assert (
        cli.main(["sql", "--lake", str(lake), "DROP TABLE x"])
        == cli.EXIT_UNUSABLE_REQUEST
    )
    assert (
        cli.main(["sql", "--lake", str(lake), "SELECT typo"])
        == cli.EXIT_UNUSABLE_REQUEST
    )
    assert (
        cli.main(["sql", "--lake", str(tmp_path), "TABLE shares"])
        == cli.EXIT_UNUSABLE_REQUEST
    )


def test_cli_runs_query_by_name(spark, lake, tidy_tables, tmp_path):
    path_args = [
        "--tables",
        tidy_tables,
        "--lake",
        str(lake),
        "--out",
        str(tmp_path / "out"),
    ]
    assert cli.main(["query", "typical_split", *path_args]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "out")), "foods") == [(2,)] * 3


def test_cli_cannot_bypass_quality_gate_to_write_mart(lake, spoilt_tables):
    with pytest.raises(SystemExit):
        cli.main(
            ["query", "food_verdicts", "--tables", spoilt_tables, "--lake", str(lake)]
        )
