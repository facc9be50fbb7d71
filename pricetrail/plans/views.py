"""SQL access to a lake through temporary views of the raw snapshots and the marts."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.ingest import landed_feed
from pricetrail.sources.marts import MartStore
from pricetrail.staging.wide import wide_lines

RAW_VIEW = "raw"
MART_VIEWS = {
    "shares": "farmer_share_monthly",
    "verdicts": "food_verdicts",
    "changes": "price_changes_yearly",
    "change_only": "change_only_monthly",
    "growth": "growth_since_2018",
}
VIEWS = (RAW_VIEW, *MART_VIEWS)

# Matches a string literal or quoted identifier (preserved), or a comment that is not a query hint.
_QUOTED_OR_COMMENT = re.compile(
    r"""(\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|--[^\n]*|/\*(?!\+).*?\*/""",
    re.DOTALL,
)


class RejectedStatementError(ValueError):
    """Raised when the SQL text is not a single read-only statement."""


def create_views(
    spark: SparkSession,
    lake: str,
    names: Iterable[str] = VIEWS,
    latest_n: int | None = None,
) -> None:
    """Create only the named temporary views over the lake's current contents.

    All marts come from the same edition. Creating ``raw`` reads only file headers, limited to each
    table's ``latest_n`` snapshots if given; see :func:`staging.wide.wide_lines` for its columns.
    """
    store = MartStore(spark, lake)
    versions = store.versions()
    for name in names:
        if name == RAW_VIEW:
            df = wide_lines(landed_feed(spark, lake, newest=latest_n))
        elif name in MART_VIEWS:
            df = store.read(MART_VIEWS[name], versions)
        else:
            raise ValueError(
                f"there is no view {name!r}; choose from {', '.join(VIEWS)}"
            )
        df.createOrReplaceTempView(name)


def find_referenced_views(statement: str) -> list[str]:
    """Return the views that a statement may reference."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    return [name for name in VIEWS if name in tokens]


def query(
    spark: SparkSession, lake: str, statement: str, latest_n: int | None = None
) -> DataFrame:
    """Run a query over the views, or ``DESCRIBE`` or ``SUMMARIZE`` a view or a query.

    This guards against mistakes but is not a security boundary: a query can call any function.

    Raises:
        RejectedStatementError: For anything else, such as a statement that writes.
    """
    command, query_sql = parse_read_only_statement(spark, statement)
    create_views(spark, lake, find_referenced_views(query_sql), latest_n)
    df = spark.sql(query_sql)
    if command == "describe":
        return spark.sql("DESCRIBE QUERY TABLE {rows}", rows=df)
    return df.summary() if command == "summarize" else df


def parse_read_only_statement(spark: SparkSession, statement: str) -> tuple[str, str]:
    """Return a statement's command, if any, and its query. Rejection does not access the lake."""
    stripped_sql = _QUOTED_OR_COMMENT.sub(lambda match: match[1] or " ", statement)
    parts = re.fullmatch(
        r"(?is)\s*(?:(describe|summarize)\s+)?(.*?)[\s;]*", stripped_sql
    )
    command, body = (parts[1] or "").lower(), parts[2]
    # Only a query can start with a parenthesis, so Spark's parser rejects any other statement.
    body = f"(TABLE {body})" if command and body.lower() in VIEWS else f"({body})"
    try:
        spark.sql(body)
    except AnalysisException as error:
        # Other analysis errors may be caused by the views not existing yet.
        if isinstance(error, ParseException):
            raise RejectedStatementError(
                f"not a single read-only query: {statement.strip()}"
            ) from error
    return command, body
