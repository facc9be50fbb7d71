"""Test data full of edge cases and malformed input. All data and defects are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pricetrail.settings import PriceIndex
from tests.support.office import (
    DECEMBER,
    FEBRUARY,
    INDEX_LABELS,
    JANUARY,
    LABELS,
    NATION,
    NORTH,
    SOUTH,
    SPECIES_LABELS,
    Office,
    index_months,
    csv_line,
    months,
    quarters,
    quote_labels,
)

YEARS = range(2018, 2026)
NOVEMBER = datetime(2025, 11, 2, 1, 30)
LONG_LABEL = 'LEEK, 7" BUNCH; ' * 1500
STAPLES = {
    "Bean": "BEAN, RED",
    "Round bavulewe": "BAVULEWE",
    "Éclair": 'ÉCLAIR ","X',
    "leek": LONG_LABEL,
    "Carp": "CARP",
    "Eel": "EEL",
    "Goat": "GOAT",
    "Hen": "HEN",
    "𠮷 root": "ROOT 𠮷",
    "Split": "SPLIT",
}
BAD_CELLS = [
    "",
    " 4.10",
    "4.",
    ".5",
    "+4",
    "1e3",
    "NaN",
    "٤",
    "1/",
    "...",
    "....",
    "4.1.0",
    "-",
]
EDGE_CASE_NUMBERS = ["0", "0.00", "-0.00", "-3.50", "007.5", "12345678.9", "0.0001"]
MALFORMED_LINES = [
    "",
    '"cut',
    '"a"',
    "a,b,1",
    '"a", "b",1',
    '"a","b"x,1',
    '"a","b","1"',
    '"a","b"',
]


def make_edge_case_office(seed: int = 7) -> Office:
    builder = _EdgeCaseOfficeBuilder(random.Random(seed))
    builder.places()
    builder.retail_tables()
    builder.odd_headers()
    builder.farm_and_wholesale_tables()
    builder.price_index()
    builder.staples()
    builder.exclusions_and_spot_checks()
    builder.claims_and_baskets()
    builder.deliveries()
    return builder.office


class _EdgeCaseOfficeBuilder:
    def __init__(self, rng: random.Random):
        self.dice = rng
        self.office = Office().with_places()

    def cells(
        self, seed: str, level: float, periods: Sequence[str], error_rate: float
    ) -> list[str]:
        """Generate a seasonal random walk, stable across releases, and inject new random errors."""
        walk_rng, cells = random.Random(seed), []
        phase = walk_rng.random() * 2 * math.pi
        for column in range(len(periods)):
            level *= math.exp(walk_rng.gauss(0, 0.07))
            cell = (
                f"{level * (1 + 0.2 * math.sin(phase + column * 2 * math.pi / 13)):.2f}"
            )
            edge_case = self.dice.choice(BAD_CELLS + EDGE_CASE_NUMBERS)
            dirty_cells = [".", "..", "..", "..", f"{level:.2f}", edge_case]
            cells.append(
                self.dice.choice(dirty_cells)
                if self.dice.random() < error_rate
                else cell
            )
        return cells

    def lines(
        self,
        places: Sequence[str],
        commodities: Sequence[str],
        level: float,
        periods: Sequence[str],
    ) -> list[tuple[str, ...]]:
        return [
            (
                place,
                commodity,
                *self.cells(f"{place}{commodity}{level}", level, periods, error_rate),
            )
            for commodity in commodities
            for place, error_rate in zip(places, [0.01] + [0.15] * len(places))
            if place == places[0] or self.dice.random() < 0.85
        ]

    def places(self) -> None:
        ambiguous = [
            ("100100000", "Twin", "province", NORTH),
            ("200100000", "TWIN", "province"),
        ]
        self.office.add("geolocations", *ambiguous)
        labels = [("north coast", NORTH), ("no code", None), ("elsewhere", "999999999")]
        self.office.add("geo_labels", *labels)

    def retail_tables(self) -> None:
        places = ["TAVELORA", "..North", "..SÜD", "....Twin", "...Süd ", "..Nowhere"]
        commodities = [name for name in STAPLES.values() if name != "SPLIT"] + [
            "",
            "TWO\r\nLINES",
        ]
        self.office.table("R1", "retail")
        for released_at in (DECEMBER, JANUARY, FEBRUARY, NOVEMBER):
            periods = months(*YEARS)[: -13 if released_at == DECEMBER else None]
            rows = self.lines(places, commodities, 60, periods)
            rows += self.lines(["..NORTH"], ["CARP"], 60, periods)[:1]
            early_cells = self.cells("early", 50, periods[:60], 0) + [".."] * (
                len(periods) - 60
            )
            lines = [
                csv_line(*row) for row in [*rows, ("Tavelora", "SPLIT", *early_cells)]
            ]
            lines += [
                *MALFORMED_LINES,
                lines[0] + ",1",
                lines[1] + "\n",
                quote_labels(*LABELS, *periods),
            ]
            late_fetched_at = (
                FEBRUARY + timedelta(days=9) if released_at == NOVEMBER else None
            )
            self.office.release(
                "R1", released_at, [*LABELS, *periods], lines, late_fetched_at
            )

        # Continue one series in an unlisted table, with irregular indentation and partial overlap.
        periods = months(*YEARS[4:])
        remainder = [
            csv_line(".tavelora", "SPLIT", "0", *self.cells("late", 55, periods[1:], 0))
        ]
        self.office.release("R2 é+%41/[x]:*", JANUARY, [*LABELS, *periods], remainder)

        self.office.add(
            "source_tables", ("R3", "Retail"), ("R4", "retail"), ("R5", "retail")
        )
        for table_id in ("R3", "R4"):
            for released_at, price in [
                (NOVEMBER, 5),
                (DECEMBER, None),
                (JANUARY, "5.00"),
            ]:
                lines = [csv_line("..North", "SALT", price, 6)] if price else []
                self.office.release(
                    table_id, released_at, [*LABELS, *months(2025)[:2]], lines
                )
        self.office.release("R4", FEBRUARY, [*LABELS, "2025 January"], [])

    def odd_headers(self) -> None:
        headers = {
            "repeated": ["2024 May", "2024 June", "2024 May", "2024 July"],
            "backwards": [
                "2025 March",
                "2025 February",
                "2025 January",
                "1999 January",
            ],
            "misspelt": ["2024 may", "2024  May", "24 May", "2024 Quarter 1"],
            "gapped": ["2024 January", "", "2024 Jan", "2024 April"],
        }
        for name, periods in headers.items():
            for released_at, cells in [
                (JANUARY, (1, 2, 3, 9)),
                (FEBRUARY, ("..", 2, 4, 9)),
            ]:
                lines = [csv_line("TAVELORA", name, *cells)]
                self.office.release(
                    f"H-{name}", released_at, [*LABELS, *periods], lines
                )

        self.office.add("source_tables", ("H-narrow", "retail", "Food", ""))
        self.office.release(
            "H-narrow",
            JANUARY,
            LABELS,
            [quote_labels("a", "b"), csv_line("a", "b", "")],
        )
        self.office.release("H-narrow", FEBRUARY, [], [quote_labels("a", "b")])
        unquoted_header = quote_labels(*LABELS) + ",2024 May"
        self.office.download("H-bare", JANUARY, unquoted_header, JANUARY)
        first = csv_line("TAVELORA", "bare", 3)
        last = csv_line("..North", "bare", 4)
        lines = [(-700, first), (0, unquoted_header), (2**40, last)]
        self.office.add(
            "snapshot_lines", *(("H-bare", JANUARY, *line) for line in lines)
        )

    def farm_and_wholesale_tables(self) -> None:
        places = ["TAVELORA", "..NORTH 1/", "..Süd\t 12/"]
        places += ["..No code ", ".Elsewhere", "....Twin", "..X"]
        layouts = [
            ("F1", "farmgate", LABELS, ["Bean", "Round bavulewe", "Goat", "Split"], 30),
            ("F2", "farmgate", LABELS[::-1], ["Éclair", "leek"], 45),
            ("F3", "farmgate", ("Geolocation", "Type"), ["Hen", "𠮷 root"], 70),
            ("F4", "farmgate", SPECIES_LABELS, ["..Carp", "Eel"], 25),
            (
                "W1",
                "wholesale",
                LABELS,
                [name for name in STAPLES if name != "Hen"],
                48,
            ),
        ]
        for table_id, kind, labels, commodities, level in layouts:
            self.office.table(table_id, kind, labels)
            periods = (quarters if labels == SPECIES_LABELS else months)(2017, *YEARS)
            periods += [
                "2026 January" if labels == SPECIES_LABELS else "2026 Quarter 1"
            ]
            for released_at in (JANUARY, FEBRUARY):
                rows = self.lines(places, commodities, level, periods)
                sparse_cells = [
                    self.dice.choice(["..", "0.00", "...", "31.00"]) for _ in periods
                ]
                rows += [("..North Coast", commodities[0], *sparse_cells)]
                rows += [("All", commodities[-1], *sparse_cells)]
                order = slice(None, None, -1 if labels[1] == "Geolocation" else 1)
                lines = [
                    csv_line(*row[:2][order], *row[2:]) for row in rows
                ] + MALFORMED_LINES[:2]
                self.office.release(table_id, released_at, [*labels, *periods], lines)

    def price_index(self) -> None:
        periods = index_months(*YEARS)[:-3]
        index = PriceIndex()
        levels = [f"{100 + column / 3:.1f}" for column in range(len(periods))]
        levels[20:23] = ["0", "...", "n.a."]
        lines = [
            csv_line("TAVELORA", group, *levels)
            for group in (*index.groups[:3], "9 - STRAY")
        ]
        lines += [csv_line("..North", index.all_goods, *levels), lines[1], "junk"]
        self.office.table("P1", "cpi", INDEX_LABELS).table("P2", "cpi", INDEX_LABELS)
        self.office.release(
            "P1", JANUARY, [*INDEX_LABELS, *periods], lines[:2] + ["junk"]
        )
        self.office.release("P1", FEBRUARY, [*INDEX_LABELS, *periods], lines)
        missing_value_lines = [csv_line("TAVELORA", "x", "..")]
        self.office.release(
            "P2", JANUARY, [*INDEX_LABELS, "2018 Jan"], missing_value_lines
        )

    def staples(self) -> None:
        add, choice = self.office.add, self.dice.choice
        for staple, commodity in {
            **STAPLES,
            "Bean twin": "BEAN, RED",
            "Greens": None,
        }.items():
            category = choice(["Greens", "Carp", None])
            unit = choice(["kg", "pc", "KG", None])
            add("staples", (staple, category, unit, commodity))
        sources = {"Bean": "F1", "Round bavulewe": "F1", "Split": "F1"}
        sources |= {"Éclair": "F2", "leek": "F2", "Hen": "F3", "Carp": "F4"}
        for staple, table_id in sources.items():
            add("commodity_maps", (staple, "farmgate", table_id, staple, 0.64))
        for staple in STAPLES:
            add("commodity_maps", (staple, "wholesale", "W1", staple, 9.0))
        add(
            "commodity_maps",
            ("Bean twin", "farmgate", "F1", "Bean", 0.64),
            ("Goat", "farmgate", "F1", "Goat", math.nan),
            ("Eel", "farmgate", "F4", "Eel", math.inf),
            ("𠮷 root", "farmgate", "F3", "𠮷 root", 0.0),
            ("Unsold", "farmgate", "F1", "Bean", 1.0),
            ("Unfarmed", "wholesale", None, None),
            ("Greens", "farmgate", "W1", "Bean", 1.0),
            ("Greens", "retail", "", "CARP", 1.0),
            ("Goat", "change_only", "F1", "Goat", None, "live weight", "goat", None),
            ("Hen", "change_only", "F3", "Hen"),
            ("Eel", "change_only", "F4", "Eel"),
            ("𠮷 root", "change_only", "F3", "𠮷 root"),
        )

    def exclusions_and_spot_checks(self) -> None:
        self.office.add(
            "share_exclusions",
            (SOUTH, "leek", None, "other unit"),
            (SOUTH, "leek", None),
            (SOUTH, "leek", date(2020, 1, 1)),
            (NORTH, "Bean", None),
            (NATION, "Éclair", date(2025, 12, 1)),
            (NATION, "Éclair", date(2025, 11, 15)),
            (NATION, "Carp", date(2025, 8, 1)),
            (NATION, "Carp", date(2025, 4, 1)),
            (None, "Bean", None),
            (None, None, None, None),
        )
        choice = self.dice.choice
        series_keys = [
            ("retail", None, "BEAN, RED"),
            ("retail", "R9", "CARP"),
            ("farmgate", "F1", "Bean"),
            ("farmgate", None, "Bean"),
            ("farmgate", "F4", "Carp"),
            ("wholesale", None, "Split"),
            ("cpi", None, PriceIndex().all_goods),
            ("Retail", None, "CARP"),
            ("retail", None, None),
        ]
        for check_id in range(200):
            kind, table_id, commodity = choice(series_keys)
            month = choice(
                [
                    date(2018, 1, 1),
                    date(2021, choice([4, 5]), 1),
                    date(2018, 1, 2),
                    None,
                ]
            )
            price = choice([31.0, 31.004, 100.0, 55.5, 0.0, math.nan, math.inf, None])
            geo_code = choice([NATION, NORTH, None])
            spot_check = (check_id, kind, table_id, geo_code, commodity, month, price)
            self.office.add("spot_checks", spot_check)

    def claims_and_baskets(self) -> None:
        choice = self.dice.choice
        names = [*STAPLES, "Greens", "bean", None]
        texts = [
            'a "b", c',
            " lead ",
            "cr\rlf\r\nend\n",
            "#not a comment",
            "\\",
            "𠮷",
            "",
            None,
        ]
        urls = [
            "https://records.example/1",
            "http://records.example",
            "HTTPS://x",
            "",
            None,
        ]
        quantities = [
            1.0,
            2.0,
            0.5,
            0.25,
            12.0,
            50.0,
            0.0,
            -1.0,
            math.nan,
            math.inf,
            None,
        ]
        for claim_id in range(80):
            claim = (
                choice(names),
                choice(["suspect", "suspect", "alibi", "Suspect", None]),
                choice(texts),
                choice(texts),
                choice(["ruling", "charge", "research", "", None]),
                choice(["Decided", "an OPINION piece", "opİnion", "", None]),
                choice(texts),
                choice(urls),
                choice([date(2024, 1, 1), date(2025, 6, 30), None]),
                date(2026, 1, 1),
                choice([1e6, 2.5e-7, 0.0, -0.0, math.nan, -math.inf, None]),
            )
            self.office.add("public_claims", (claim_id, *claim))
        for basket_id in range(25):
            for line_no in range(choice([1, 4, 12])):
                quantity = choice(quantities)
                row = (
                    basket_id,
                    line_no,
                    choice(names),
                    choice(texts),
                    quantity,
                    basket_id in (3, 5),
                )
                self.office.add("basket_lines", *[row] * choice([1, 1, 2]))

    def deliveries(self) -> None:
        """Add retries, rejected responses and duplicate lines and listings, then shuffle all rows."""
        office, choice = self.office, self.dice.choice
        for _, table_id, released_at, fetched_at, header in list(
            office.rows["downloads"]
        ):
            retry_header = choice(
                [None, "", "<html>", '"Place","Thing",', header + ',"2030 May"']
            )
            retried_at = fetched_at + timedelta(hours=choice([0, 1]))
            office.download(table_id, released_at, retry_header, retried_at)
            for poll in range(4):
                ts = released_at.isoformat()
                malformed_ts = choice(
                    [ts + "Z", ts[:-3], "2026-02-30T00:00:00", ts + "\n", None]
                )
                listing = (
                    choice(
                        [
                            f"{table_id}.px",
                            f"{table_id}.px",
                            table_id,
                            f"{table_id}.px.px",
                            None,
                        ]
                    ),
                    choice(["t", "t", "t", "l", None]),
                    choice([ts, ts, "2026-03-08T02:30:00", malformed_ts]),
                    choice(["retail", "farmgate", "wholesale", "cpi", "Retail"]),
                    fetched_at + timedelta(days=poll // 2),
                )
                office.add("listings", listing)
        office.release(
            "F1", datetime(2026, 2, 20), ["Place", "Thing"], [quote_labels("a", "b")]
        )
        office.add(
            "snapshot_lines", *self.dice.choices(office.rows["snapshot_lines"], k=120)
        )
        for rows in office.rows.values():
            self.dice.shuffle(rows)
