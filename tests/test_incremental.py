"""Check that streams and merges are unaffected by input batching, ordering and duplicates."""

from __future__ import annotations

import re
import shutil
from functools import partial

import pytest

from pricetrail.concurrency import run_concurrently
from pricetrail.registry import QUERIES
from pricetrail.releases.current import CurrentPrices
from pricetrail.sources.tables import Tables
from pricetrail.staging.feed import Feed
from tests.support.odd_office import NOVEMBER, make_edge_case_office
from tests.support.office import (
    DECEMBER,
    FEBRUARY,
    JANUARY,
    LABELS,
    Office,
    csv_line,
    months,
)
from tests.support.results import ReferenceResults, assert_same_rows, rows

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    """Return each stream's result after one load, a simulated pre-commit crash and a second load."""
    input_dir = tmp_path_factory.mktemp("arriving")
    store_dir = tmp_path_factory.mktemp("stores")

    def run_all_streams():
        def run_stream(name):
            return QUERIES[name](
                spark.newSession(), str(input_dir), f"{store_dir}/{name}"
            ).toArrow()

        return run_concurrently(
            spark, {name: partial(run_stream, name) for name in STREAMING_QUERIES}
        )

    first_load = make_edge_case_office()
    second_load = Office()
    for name in ("snapshot_lines", "listings"):
        records = first_load.rows[name]
        first_load.rows[name] = records[: len(records) // 2]
        second_load.rows[name] = records[len(records) // 4 :]
    first_load.write(input_dir, "first")
    run_all_streams()

    # Delete the commit markers to simulate a crash between writing a batch and committing it.
    for marker in store_dir.glob("*/progress/commits/*"):
        marker.unlink()
    second_load.write(input_dir, "second")
    return run_all_streams()


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_resumed_stream_has_no_missing_or_duplicate_rows(resumed, odd_tables, name):
    assert_same_rows(resumed[name], ReferenceResults(odd_tables)[name])


def write_lines_file(folder, part_name, table_id, *line_numbers):
    """Write one part file with the given lines of a table's January release."""
    lines = (
        (table_id, JANUARY, n, csv_line("A", f"food {n}", n)) for n in line_numbers
    )
    Office().add("snapshot_lines", *lines).write(folder, part_name)


def record_download(folder, table_id):
    Office().release(table_id, JANUARY, [*LABELS, "2025 May"], []).write(
        folder, table_id
    )


def test_stream_salts_join_key_when_catalog_is_not_broadcast(
    spark, tidy_tables, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(session, tidy_tables)
    feed = Feed.of_downloads(
        tables.replace(snapshot_lines=tables.stream("snapshot_lines"))
    )
    feed.accepted_lines.explain()
    plan = capsys.readouterr().out
    assert re.search(r"hashpartitioning\(table_id#\d+, released_at#\d+, salt", plan)


@pytest.fixture(scope="module")
def revised_tables(tmp_path_factory):
    """Write four releases of a series: one price unchanged, one revised, one deleted and restored."""
    office = Office()
    releases = {
        NOVEMBER: (1, 9, 3),
        DECEMBER: (1, 2, 3),
        JANUARY: (1, 5, "."),
        FEBRUARY: (1, 5, 3),
    }
    for released_at, cells in releases.items():
        office.release(
            "T", released_at, [*LABELS, *months(2025)[:3]], [csv_line("A", "B", *cells)]
        )
    return office.write(tmp_path_factory.mktemp("revised"))


def test_duplicate_late_or_uncommitted_merge_is_noop(spark, revised_tables, tmp_path):
    feed = Feed.of_downloads(Tables(spark, revised_tables))

    def merge(folder, *releases):
        store = CurrentPrices(spark, str(tmp_path / folder))
        for released_at in releases:
            store.merge(feed.where(f"released_at = '{released_at}'"))
        return rows(store.read(), "price", "changed_at")

    assert merge("store", DECEMBER) == [(1, DECEMBER), (2, DECEMBER), (3, DECEMBER)]
    assert merge("store", JANUARY, JANUARY, NOVEMBER) == [(1, DECEMBER), (5, JANUARY)]

    # Simulate an interrupted merge: copy February's prices but not the log entry that commits them.
    shutil.copytree(tmp_path / "store/applied", tmp_path / "stopped/applied")
    committed = merge("store", FEBRUARY)
    shutil.copytree(tmp_path / "store/prices", tmp_path / "stopped/prices")
    assert merge("stopped") == [(1, DECEMBER), (5, JANUARY)]
    assert (
        merge("stopped", FEBRUARY)
        == committed
        == [(1, DECEMBER), (3, FEBRUARY), (5, JANUARY)]
    )
