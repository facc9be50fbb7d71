"""Test data builder for the input tables of a fictional statistics office."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pricetrail.settings import NATIONAL_CODE, PriceIndex
from pricetrail.sources.tables import SCHEMAS

NATION = NATIONAL_CODE
NORTH = "100000000"
SOUTH = "200000000"
DECEMBER = datetime(2025, 12, 5, 8)
JANUARY = datetime(2026, 1, 6, 9)
FEBRUARY = datetime(2026, 2, 4)

LABELS = ("Geolocation", "Commodity")
SPECIES_LABELS = ("Geolocation", "Species")
INDEX_LABELS = ("Geolocation", "Commodity Description")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def months(*years: int) -> list[str]:
    return [
        f"{year} {name}"
        for year in years
        for name in (*calendar.month_name[1:], "Annual")
    ]


def quarters(*years: int) -> list[str]:
    names = ("Quarter 1", "Quarter 2", "Quarter 3", "Quarter 4", "Annual")
    return [f"{year} {name}" for year in years for name in names]


def index_months(*years: int) -> list[str]:
    return [
        f"{year} {name}" for year in years for name in (*calendar.month_abbr[1:], "Ave")
    ]


def quote_labels(*labels: str) -> str:
    return ",".join('"' + label.replace('"', '""') + '"' for label in labels)


def csv_line(first_label: str, second_label: str, *cells: object) -> str:
    return ",".join([quote_labels(first_label, second_label), *map(str, cells)])


class Office:
    """Builder that holds the rows of every input table. All tables start empty."""

    def __init__(self) -> None:
        self.rows: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}

    def add(self, table_name: str, *rows: tuple) -> Office:
        """Append rows to a table. Omitted trailing columns are null."""
        self.rows[table_name].extend(rows)
        return self

    def table(self, table_id: str, kind: str, labels: Sequence[str] = LABELS) -> Office:
        return self.add(
            "source_tables", (table_id, kind, "Food", quote_labels(*labels) + ",")
        )

    def download(
        self,
        table_id: str,
        released_at: datetime,
        header: str | None,
        fetched_at: datetime,
    ) -> Office:
        download_id = len(self.rows["downloads"]) + 1
        return self.add(
            "downloads", (download_id, table_id, released_at, fetched_at, header)
        )

    def release(
        self,
        table_id: str,
        released_at: datetime,
        column_names: Sequence[str],
        lines: Iterable[str],
        fetched_at: datetime | None = None,
    ) -> Office:
        """Add a download with the given header columns, along with its snapshot lines."""
        fetched_at = fetched_at or released_at + timedelta(days=1)
        self.download(table_id, released_at, quote_labels(*column_names), fetched_at)
        rows = (
            (table_id, released_at, line_no, line)
            for line_no, line in enumerate(lines, start=1)
        )
        return self.add("snapshot_lines", *rows)

    def with_places(self) -> Office:
        """Add the nation and two regions to both ``geolocations`` and ``geo_labels``."""
        self.add("geolocations", (NATION, "Tavelora", "national"))
        self.add(
            "geolocations",
            (NORTH, "North", "region", NORTH),
            (SOUTH, "Süd", "region", SOUTH),
        )
        return self.add(
            "geo_labels", ("tavelora", NATION), ("north", NORTH), ("süd", SOUTH)
        )

    def write(self, folder: Path, part_name: str = "part-0") -> str:
        """Write each table as an additional part file in ``folder/NAME.parquet``."""
        for name, rows in self.rows.items():
            fields = [field.split() for field in SCHEMAS[name].split(",")]
            schema = pa.schema(
                [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
            )
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            )
            (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(table, folder / f"{name}.parquet" / f"{part_name}.parquet")
        return str(folder)


CLEAN_YEARS = range(2018, 2026)
CLEAN_HEADER = [*LABELS, *months(*CLEAN_YEARS)]
CLEAN_STAPLES = {"Bean": 40.0, "Leek": 25.0}


def make_clean_lines(scale: float = 1.0) -> list[str]:
    """Build one CSV line per staple and location: scaled base price plus seasonality and trend."""
    columns = range(len(months(*CLEAN_YEARS)))
    return [
        csv_line(
            place,
            staple.upper(),
            *(f"{scale * level + n % 13 + n / 10:.2f}" for n in columns),
        )
        for staple, level in CLEAN_STAPLES.items()
        for place in ("TAVELORA", "..North", "..Süd")
    ]


def make_clean_office() -> Office:
    """Build a dataset with one valid December release per table kind."""
    office = Office().with_places()
    for kind, scale in {"retail": 1.0, "wholesale": 0.7, "farmgate": 0.4}.items():
        table_id = kind[0].upper()
        office.table(table_id, kind).release(
            table_id, DECEMBER, CLEAN_HEADER, make_clean_lines(scale)
        )

    periods = index_months(*CLEAN_YEARS)
    levels = [100 + column / 4 for column in range(len(periods))]
    lines = [csv_line("TAVELORA", group, *levels) for group in PriceIndex().groups]
    office.table("P", "cpi", INDEX_LABELS).release(
        "P", DECEMBER, [*INDEX_LABELS, *periods], lines
    )

    for staple in CLEAN_STAPLES:
        office.add("staples", (staple, "Greens", "kg", staple.upper()))
        office.add("commodity_maps", (staple, "farmgate", "F", staple.upper(), 1.0))
        office.add("commodity_maps", (staple, "wholesale", "W", staple.upper()))
    return office.add(
        "spot_checks", (1, "retail", None, NATION, "BEAN", date(2018, 1, 1), 40.0)
    )


def make_dirty_office() -> Office:
    """Extend the clean dataset with synthetic nulls, duplicates, gaps, zeros and unusual staples."""
    office = make_clean_office()
    rising_prices = [f"{30 * 1.03**n:.2f}" for n in range(len(CLEAN_HEADER) - 2)]
    dirty_prices = [*rising_prices[:30], "..", 0, -1, *rising_prices[33:]]
    retail_lines = [
        csv_line(place, food, *dirty_prices)
        for place in ("TAVELORA", "....Hill")
        for food in "KE"
    ]
    conflicting_line = csv_line(
        "..North", "BEAN", 7, 0, *[".."] * (len(rising_prices) - 2)
    )
    office.table("R2", "retail").release(
        "R2", DECEMBER, CLEAN_HEADER, [*retail_lines, conflicting_line, ""]
    )
    office.add(
        "snapshot_lines",
        ("R2", DECEMBER, 1, retail_lines[0]),
        ("R2", DECEMBER, 9, None),
    )

    farmgate_line = csv_line(
        "TAVELORA", "K", *(float(price) / 2 for price in rising_prices)
    )
    office.table("F2", "farmgate").release(
        "F2", DECEMBER, CLEAN_HEADER, [farmgate_line]
    )
    periods = quarters(*CLEAN_YEARS)
    quarterly_line = csv_line("TAVELORA", "E", *range(5, 5 + len(periods)))
    office.table("Q", "farmgate", SPECIES_LABELS)
    office.release("Q", DECEMBER, [*SPECIES_LABELS, *periods], [quarterly_line])

    office.add("geolocations", *[("110000000", "Hill", "province", NORTH)] * 2)
    office.add("staples", ("Kale", "Greens", "kg", "K"), ("Eel", "Fish", "kg", "E"))
    office.add("staples", (None, "Greens", "kg", "LEEK"), ("Unsold",))
    office.add("commodity_maps", ("Kale", "farmgate", "F2", "K", 1.0))
    office.add("commodity_maps", ("Kale", "change_only", "F2", "K"))
    office.add("commodity_maps", ("Eel", "farmgate", "Q", "E", 0.5))
    office.add("commodity_maps", (None, "farmgate", "F", "LEEK", 1.0))
    exclusions = [
        (NATION, "Kale", date(2024, 12, 1)),
        (SOUTH, "Leek"),
        (None, "Bean"),
        (NORTH,),
    ]
    return office.add("share_exclusions", *exclusions * 2)
