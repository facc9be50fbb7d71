"""Tests for storage round trips and the safety of interrupted or repeated writes."""

from __future__ import annotations

import hashlib
import tracemalloc
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pricetrail.operators import lookup
from pricetrail.plans.queries import load_lookups
from pricetrail.sources.lookups import read_lookup, read_lookups, write_lookups
from pricetrail.sources.marts import MartStore
from pricetrail.sources.scratch import create_scratch_folder, stored
from pricetrail.sources.storage import Location
from pricetrail.sources.tables import LOOKUP_SCHEMAS, Tables
from tests.support.office import LABELS
from tests.support.results import rows, table

HEADER = [*LABELS, "2025 May"]
JOB_FAILURE_ERRORS = (Py4JJavaError, PySparkException)


def test_lookups_round_trip_through_csv(spark, odd_tables, tmp_path):
    def normalize_rows(df):
        return sorted(
            repr([None if x == "" else x for x in row]) for row in df.collect()
        )

    tables = Tables(spark, odd_tables)
    write_lookups(tables, str(tmp_path))
    for name, loaded_df in read_lookups(spark, str(tmp_path)).items():
        assert loaded_df.dtypes == tables[name].dtypes
        assert normalize_rows(loaded_df) == normalize_rows(tables[name])


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_load_lookups_profiles_each_column(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = []
    for name in LOOKUP_SCHEMAS:
        lookup_table = pq.read_table(f"{tables_dir}/{name}.parquet")
        for field in lookup_table.schema:
            values = [
                x for x in lookup_table[field.name].to_pylist() if x not in (None, "")
            ]
            char_count = sum(map(len, values)) if field.type == pa.string() else None
            # Deduplicate floats by repr because NaN != NaN; add zero to normalize -0.0 to 0.0.
            distinct_values = {
                repr(x + 0) if isinstance(x, float) else x for x in values
            }
            counts = (
                len(lookup_table),
                len(lookup_table) - len(values),
                len(distinct_values),
                char_count,
            )
            expected.append((name, field.name, *counts))
    assert rows(load_lookups(spark, tables_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "content",
    [
        "geo_code,staple,price_month,reason\n01,Bean,soon,\n",
        "staple,geo_code,price_month,reason\n",
    ],
    ids=["bad value", "wrong header"],
)
def test_read_lookup_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "share_exclusions.csv").write_text(content)
    with pytest.raises(JOB_FAILURE_ERRORS):
        read_lookup(spark, str(tmp_path), "share_exclusions").collect()


def test_marts_are_published_atomically(spark, tmp_path):
    def make_marts(staple):
        df = table(spark, "staple string, month date", (staple, date(2025, 1, 1)))
        baseline = df.selectExpr("staple", "1 AS calendar_month")
        return {"change_only_monthly": df, "seasonal_baseline": baseline}

    def read_published_staples():
        return [store.read(name).first().staple for name in store.versions()]

    store = MartStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("seasonal_baseline")
    store.publish(make_marts("old"))
    old_version_df = store.read("seasonal_baseline")

    failing_df = spark.range(1).selectExpr(
        "string(raise_error('x')) AS staple", "1 AS calendar_month"
    )
    with pytest.raises(JOB_FAILURE_ERRORS):
        store.publish(make_marts("half") | {"seasonal_baseline": failing_df})
    assert read_published_staples() == ["old", "old"]

    store.publish(make_marts("new"))
    assert read_published_staples() == ["new", "new"]
    assert old_version_df.first().staple == "old"


def test_mart_is_written_in_sort_order_with_nulls_last(spark, tmp_path):
    changes = [("a", None), ("b", -1.0), ("d", 2.0), ("c", 2.0)]
    verdicts = table(spark, "staple string, middle_change double", *changes)
    MartStore(spark, str(tmp_path)).publish({"food_verdicts": verdicts})
    files = sorted(tmp_path.glob("mart/food_verdicts/*/*.parquet"))
    assert [
        x for file in files for x in pq.read_table(file)["staple"].to_pylist()
    ] == list("cdba")


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "edition"
    file.create_text("first")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "first"


def test_scratch_folder_is_created_under_session_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(str(Location(spark, checkpoint_dir)))


def test_stored_prices_compress_to_under_half_of_text_size(spark):
    prices_expr = (
        "transform(sequence(1, 100), nth -> string(pmod(hash(id, nth), 9000) / 100))"
    )
    lines = stored(
        spark.range(2000).selectExpr(f"array_join({prices_expr}, ',') AS cells")
    )
    (text_bytes,) = lines.selectExpr("sum(length(cells))").first()
    assert (
        sum(len(Location(spark, x).read_bytes()) for x in lines.inputFiles())
        < text_bytes / 2
    )
