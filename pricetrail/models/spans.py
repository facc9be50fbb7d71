"""Date ranges for all long-run comparisons: the base year and the trailing 12 months."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Spans:
    """The base year (``then``) and the 12 months ending at ``latest_month`` (``now``).

    The ``now`` span is empty if ``latest_month`` is None.
    """

    base_year: int
    latest_month: date | None

    @property
    def bounds(self) -> dict[str, str]:
        """SQL expressions for the first and last month of each span."""
        now_end = f"DATE '{self.latest_month}'" if self.latest_month else "date(NULL)"
        return {
            "then_start": f"make_date({self.base_year}, 1, 1)",
            "then_end": f"make_date({self.base_year}, 12, 1)",
            "now_start": f"add_months({now_end}, -11)",
            "now_end": now_end,
        }

    def covers(self, span: str) -> str:
        """Return a SQL predicate for whether ``month`` is in the span ``then`` or ``now``."""
        start = self.bounds[f"{span}_start"]
        end = self.bounds[f"{span}_end"]
        return f"(month >= {start} AND month <= {end})"

    def means(self, column: str) -> list[str]:
        """Return SQL for a column's mean in each span: ``<column>_then`` and ``<column>_now``."""
        return [
            f"avg({column}) FILTER (WHERE {self.covers(span)}) AS {column}_{span}"
            for span in ("then", "now")
        ]
