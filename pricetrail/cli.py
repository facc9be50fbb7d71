"""Refresh a lake, validate input data, export datasets, or run named queries and ad hoc SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from pricetrail.plans import views
from pricetrail.plans.build import FullBuild, PublishedBuild
from pricetrail.plans.export import describe_export, export_datasets
from pricetrail.plans.refresh import refresh
from pricetrail.quality.suite import CHECKS, ERROR, run_checks
from pricetrail.registry import QUERIES
from pricetrail.session import get_session
from pricetrail.settings import Settings
from pricetrail.sources.lookups import read_lookups
from pricetrail.sources.tables import Tables

EXIT_BLOCKED = 1
EXIT_UNUSABLE_REQUEST = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _run_query:
        for option in (
            _get_folder_args(args).keys()
            - inspect.signature(QUERIES[args.name]).parameters
        ):
            parser.error(f"{args.name} takes no --{option}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        return args.run(get_session(), args)
    except (FileNotFoundError, views.RejectedStatementError) as error:
        print(error, file=sys.stderr)
    except AnalysisException as error:
        # Print only the first line; the rest is Spark's query plan, which does not help fix a typo.
        print(str(error).splitlines()[0], file=sys.stderr)
    return EXIT_UNUSABLE_REQUEST


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    result = refresh(
        _load_tables(spark, args),
        args.lake,
        force=args.force,
        settings=_build_settings(args),
    )
    if result.publication is not None:
        result.publication.report.to_frame(spark).show(len(CHECKS), truncate=False)
    print(
        f"{result.outcome} (snapshots written: {result.snapshots_written}, reason: {result.reason})"
    )
    return result.exit_code


def _run_check(spark: SparkSession, args: argparse.Namespace) -> int:
    report = run_checks(
        FullBuild(_load_tables(spark, args), _build_settings(args)), args.out, args.only
    )
    report.to_frame(spark).show(len(CHECKS), truncate=False)
    return EXIT_BLOCKED if report.violations(ERROR) else 0


def _run_export(spark: SparkSession, args: argparse.Namespace) -> int:
    export_datasets(PublishedBuild(_load_tables(spark, args), args.lake), args.out)
    describe_export(spark, args.out).show(truncate=False)
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = QUERIES[args.name](spark, args.tables, **_get_folder_args(args))
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(args.rows, truncate=False)
    return 0


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    views.query(spark, args.lake, args.statement, args.newest).show(
        args.rows, truncate=False
    )
    return 0


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    tables = Tables(spark, args.tables)
    return (
        tables.replace(**read_lookups(spark, args.lookups)) if args.lookups else tables
    )


def _get_folder_args(args: argparse.Namespace) -> dict[str, str]:
    return {name: vars(args)[name] for name in ("lake", "store") if vars(args)[name]}


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        verdict_margin=args.verdict_margin,
        move_threshold=args.move_threshold,
        as_of=args.as_of,
    )


def _build_parser() -> argparse.ArgumentParser:
    defaults = Settings()
    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    tables_parser.add_argument(
        "--lookups", help="folder of lookup CSV files to use instead"
    )
    inputs_parser = argparse.ArgumentParser(add_help=False, parents=[tables_parser])
    inputs_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=defaults.as_of, metavar="DAY"
    )
    inputs_parser.add_argument(
        "--verdict-margin", type=float, default=defaults.verdict_margin
    )
    inputs_parser.add_argument(
        "--move-threshold", type=float, default=defaults.move_threshold
    )

    parser = argparse.ArgumentParser(prog="pricetrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[inputs_parser], help="land, build, check and publish"
    )
    refresh_parser.add_argument("--lake", required=True, help="root folder of the lake")
    refresh_parser.add_argument(
        "--force", action="store_true", help="build even if nothing is new"
    )
    refresh_parser.set_defaults(run=_run_refresh)

    check_parser = subparsers.add_parser(
        "check", parents=[inputs_parser], help="run checks and publish nothing"
    )
    check_parser.add_argument(
        "--out", required=True, help="new folder for the violating rows"
    )
    check_parser.add_argument(
        "--only", nargs="+", choices=CHECKS, default=CHECKS, metavar="CHECK"
    )
    check_parser.set_defaults(run=_run_check)

    export_parser = subparsers.add_parser(
        "export", parents=[tables_parser], help="write a dashboard's datasets"
    )
    export_parser.add_argument(
        "--lake", required=True, help="lake whose published marts are read"
    )
    export_parser.add_argument(
        "--out", required=True, help="folder of the export, which is replaced"
    )
    export_parser.set_defaults(run=_run_export)

    query_parser = subparsers.add_parser(
        "query",
        help="run one query by name",
        epilog="\n".join(
            f"{name:28} {query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--lake", help="lake whose published marts a figure is read from"
    )
    query_parser.add_argument(
        "--store", help="where a stream, merge or proposal keeps its files"
    )
    query_parser.add_argument(
        "--out", help="new folder to write the result to, as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print otherwise"
    )
    query_parser.set_defaults(run=_run_query)

    sql_parser = subparsers.add_parser(
        "sql", help=f"query the views {', '.join(views.VIEWS)}"
    )
    sql_parser.add_argument("--lake", required=True, help="root folder of the lake")
    sql_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )
    sql_parser.add_argument(
        "--newest", type=int, help="limit raw to so many releases of each table"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(run=_run_sql)
    return parser
