"""Tests that force large-scale code paths on small data and verify that results are unchanged."""

from __future__ import annotations

import re
import shutil
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from pricetrail.operators import folding, lookup
from pricetrail.plans.build import DraftBuild, FullBuild
from pricetrail.registry import QUERIES
from pricetrail.sources.marts import MARTS, MartStore
from pricetrail.sources.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    get_checkpoint_folder,
)
from pricetrail.sources.tables import Tables
from tests.support.office import (
    INDEX_LABELS,
    JANUARY,
    NATION,
    CLEAN_HEADER,
    csv_line,
    make_clean_lines,
    make_clean_office,
)
from tests.support.results import (
    ReferenceResults,
    assert_same_rows,
    assert_scalable,
    get_physical_plan,
    rows,
    running,
    watching_plans,
)

# Disable automatic broadcast joins and treat partitions of a few kilobytes as skewed.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}
HOT_KEY_QUERIES = [
    "quality_report",
    "food_verdicts",
    "staple_prices",
    "farmer_share_monthly",
    "check_unique_keys",
    "share_lineage",
]


@pytest.fixture(scope="module")
def hot_tables(tmp_path_factory):
    """Write skewed tables: one series and one duplicated line each make up a third of all lines."""
    blank_cells = [".."] * (len(CLEAN_HEADER) - 2)
    sparse_lines = [
        csv_line("..North", "BEAN", *blank_cells[:n], 7, *blank_cells[n + 1 :])
        for n in range(len(blank_cells))
    ]
    other_lines = [
        line for line in make_clean_lines() if not line.startswith('"..North","BEAN"')
    ]
    duplicate_lines = sparse_lines[:9] * 9
    office = make_clean_office().release(
        "R", JANUARY, CLEAN_HEADER, other_lines + sparse_lines + duplicate_lines
    )
    office.add("snapshot_lines", *[("R", JANUARY, 1, other_lines[0])] * 200)
    return office.write(tmp_path_factory.mktemp("hot"))


@pytest.fixture(scope="module")
def salted(spark, hot_tables):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folding, "MAX_GROUP_ROWS", 30)
        patch.setattr(folding, "SALTED_GROUP_ROWS", 10)
        with running(
            spark, hot_tables, HOT_KEY_QUERIES, CLUSTER_LIKE_CONFIG
        ) as queries:
            return {name: query.result() for name, query in queries.items()}


@pytest.mark.parametrize("name", HOT_KEY_QUERIES)
def test_salting_and_shuffle_joins_preserve_results(salted, hot_tables, name):
    assert salted[name].num_rows
    assert_same_rows(salted[name], ReferenceResults(hot_tables)[name])


@pytest.mark.parametrize(
    "name", ["stage_retail_prices", "staple_prices", "season_reading"]
)
def test_prices_are_shuffled_once_before_explode(spark, tidy_tables, name):
    upstream_plans = []
    with watching_plans(upstream_plans.append):
        plan = get_physical_plan(QUERIES[name](spark, tidy_tables))
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "explode" in after_shuffle and "explode" not in before_shuffle
    for operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert operator not in plan
    assert not any(
        "Exchange hashpartitioning" in x for x in upstream_plans if "line_text" in x
    )


def test_latest_retail_lines_scan_uses_partition_pruning(spark, hot_tables):
    build = FullBuild.over(spark, hot_tables)
    assert re.search(
        r"PartitionFilters: \[[^\]]*kind#[^\]]*rank#",
        get_physical_plan(build.retail_lines),
    )
    files = build.lines.selectExpr(
        "input_file_name() AS file", "kind", "snapshot_rank"
    ).distinct()
    assert len(rows(files)) == len(set(rows(files, "file")))


def test_national_chains_are_filtered_once(spark, tidy_tables):
    plans = []
    with watching_plans(plans.append):
        QUERIES["check_mart_rules"](spark, tidy_tables)
    filter_pattern = rf"Filter .*= {NATION}\).*\n.*Scan ExistingRDD\[.*retail_yield#"
    assert len(re.findall(filter_pattern, "".join(plans))) == 1


def test_draft_row_counts_do_not_rescan_marts(spark, tidy_tables, tmp_path):
    build = DraftBuild(Tables(spark, tidy_tables), str(tmp_path))
    expected = ReferenceResults(tidy_tables)
    build.marts()
    shutil.rmtree(tmp_path / "mart")
    assert build.row_counts() == {name: len(expected[name]) for name in MARTS}


def test_recompute_shuffles_lines_before_exploding_cells(spark, tidy_tables):
    plans = []
    with watching_plans(plans.append):
        QUERIES["check_recompute"](spark, tidy_tables)
    (plan,) = (x for x in plans if "AS starts_three" in x)
    after_shuffles, *_ = plan.split("Exchange hashpartitioning")
    assert "posexplode" in after_shuffles


def test_recompute_scans_monthly_data_once_per_use(spark, tidy_tables):
    plans = []
    with watching_plans(plans.append):
        plans.append(get_physical_plan(QUERIES["check_recompute"](spark, tidy_tables)))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bstore#", "".join(plans))) == 2
    assert len(re.findall(r"Scan ExistingRDD\[[^\]]*\bspan#", "".join(plans))) == 3

    # Retail prices are checksummed directly from their lines, with no materialization or shuffle.
    (plan,) = (x for x in plans if "AS change_year" in x)
    _, upstream_plan = plan.rsplit("AS change_year", 1)
    assert "posexplode(split(cells" in upstream_plan.split("Exchange")[0]


def test_plan_guard_detects_cross_join_in_checkpoint_or_mart_write(spark, tmp_path):
    months = spark.range(12).toDF("calendar_month")
    pairs = spark.range(3).toDF("staple").crossJoin(months)
    with pytest.raises(AssertionError):
        checkpointed(pairs)
    with pytest.raises(AssertionError):
        MartStore(spark, str(tmp_path)).publish({"seasonal_baseline": pairs})


@pytest.mark.parametrize("name", ["basket_receipts", "basket_summary"])
def test_hot_staple_uses_skew_join_when_prices_are_not_broadcast(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    baskets = [
        (n, 1, "Bean" if n % 50 else "Leek", f"item {n}", 1.5, False)
        for n in range(9000)
    ]
    tables_dir = make_clean_office().add("basket_lines", *baskets).write(tmp_path)
    session = spark.newSession()
    # Small tables such as the exclusions may still be broadcast.
    for key, value in (
        CLUSTER_LIKE_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ).items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    result_df = QUERIES[name](session, tables_dir)
    assert_same_rows(result_df.toArrow(), ReferenceResults(tables_dir)[name])
    assert "skew=true" in get_physical_plan(result_df)


def test_plan_guard_detects_quadratic_filter(spark):
    arrays = spark.range(3).selectExpr(
        "id", "transform(sequence(0, id), x -> x * 2) AS doubled"
    )
    flagged_df = arrays.selectExpr(
        "*", "exists(sequence(0, id), x -> doubled[x] > 1) AS found"
    )
    assert_scalable(get_physical_plan(flagged_df))
    with pytest.raises(AssertionError):
        assert_scalable(get_physical_plan(flagged_df.where("found")))


def test_table_id_filter_is_pushed_down_for_many_cpi_tables(spark, tmp_path, capsys):
    office = make_clean_office()
    for table_id in (f"P{i}" for i in range(11)):
        office.table(table_id, "cpi", INDEX_LABELS)
        office.release(table_id, JANUARY, [*INDEX_LABELS, "2025 May"], [])
    QUERIES["stage_cpi"](spark, office.write(tmp_path)).explain("formatted")
    assert "In(table_id, [P,P0,P1,P10," in capsys.readouterr().out


def test_task_retry_does_not_double_count_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df, count = checkpoint_with_metrics(
        spark.range(100).mapInArrow(fail_first_attempt, "id bigint"), "count(*)"
    )
    assert count == df.count() == 100


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
