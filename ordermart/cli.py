"""Command-line interface for loading and maintaining the warehouse and running named queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordermart.catalog import QUERIES
from ordermart.jobs.database import copy_tables, load_from_staging
from ordermart.jobs.database_star import replace_star
from ordermart.jobs.refresh import (
    STAGES,
    ExportOptions,
    StarNotPublishedError,
    run_refresh,
)
from ordermart.jobs.warehouse import Warehouse
from ordermart.plans.reports import REPORT_NAMES, star_reports
from ordermart.schemas import STAR_SCHEMA
from ordermart.session import build_session
from ordermart.sources.jdbc import SETTING_PREFIX, Database
from ordermart.sources.shop import default_regions
from ordermart.sources.store import TableStore
from ordermart.streaming.static import StaticSideChanged


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.rows, truncate=False)


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(TableStore(spark, arguments.output_dir), arguments.database)
    warehouse.create()
    return warehouse


def _cmd_refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = ExportOptions(time_pattern=arguments.time_pattern)
    run_refresh(
        spark,
        arguments.input_dir,
        arguments.output_dir,
        arguments.stage,
        options,
        arguments.database,
    )


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = QUERIES[arguments.name]
    options = {
        "output_dir": arguments.output_dir,
        "run_at": arguments.run_at,
        "strict": True,
    }
    query_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(query).parameters
    }
    _save_or_show(query(spark, arguments.data_dir, **query_kwargs), arguments)


def _cmd_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _save_or_show(
        star_reports(_open_warehouse(spark, arguments).tables())[arguments.name],
        arguments,
    )


def _cmd_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for name, table in _open_warehouse(spark, arguments).tables().items():
        table.createOrReplaceTempView(name)
    _save_or_show(spark.sql(arguments.statement), arguments)


def _get_configured_database(spark: SparkSession) -> Database:
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(
            f"Set {SETTING_PREFIX}url to the database that should get the tables."
        )
    return database


def _cmd_copy(spark: SparkSession, arguments: argparse.Namespace) -> None:
    database = _get_configured_database(spark)
    store = TableStore(spark, arguments.output_dir)
    if set(arguments.tables) & set(STAR_SCHEMA):
        raise SystemExit(
            "The star's tables refer to each other; name no table to copy all five."
        )
    if arguments.tables:
        copy_tables({name: store.read(name) for name in arguments.tables}, database)
    elif Warehouse(store).is_loaded():
        replace_star(database, Warehouse(store).tables())
    else:
        raise SystemExit(f"No star has been published in {store.root}.")


def _cmd_load_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store = TableStore(spark, arguments.output_dir)
    if violations := load_from_staging(
        _get_configured_database(spark), default_regions(spark), store
    ):
        raise SystemExit(f"The star was refused: {'; '.join(violations)}.")


def _cmd_truncate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _open_warehouse(spark, arguments).truncate(arguments.table)


def _cmd_reset(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _open_warehouse(spark, arguments).reset()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--output-dir", required=True, help="folder of the warehouse's tables"
    )
    warehouse_options.add_argument(
        "--database", help="catalog database in which to list the star's tables"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    output_options.add_argument(
        "--rows", type=int, default=50, help="rows to print when not saving"
    )

    subparsers.add_parser("list", help="list the named queries and jobs")

    refresh = subparsers.add_parser(
        "refresh",
        parents=[warehouse_options],
        help="load a CSV export through to the reports",
    )
    refresh.add_argument("input_dir", help="folder of the CSV export")
    refresh.add_argument("--stage", choices=list(STAGES), help="run only this stage")
    refresh.add_argument(
        "--time-pattern",
        help="another Spark datetime pattern that order times may have",
    )
    refresh.set_defaults(action=_cmd_refresh)

    run = subparsers.add_parser(
        "run", parents=[output_options], help="run a named query or job"
    )
    run.add_argument(
        "name",
        choices=list(QUERIES),
        metavar="name",
        help="a name from the list command",
    )
    run.add_argument("data_dir", help="folder of the source tables")
    run.add_argument(
        "--output-dir", help="where a job keeps its tables from run to run"
    )
    run.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="the time that an audit takes as now",
    )
    run.set_defaults(action=_cmd_run)

    report = subparsers.add_parser(
        "report",
        parents=[warehouse_options, output_options],
        help="compute a report from the stored star",
    )
    report.add_argument("name", choices=REPORT_NAMES)
    report.set_defaults(action=_cmd_report)

    sql = subparsers.add_parser(
        "sql",
        parents=[warehouse_options, output_options],
        help="query the stored star in Spark SQL",
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_cmd_sql)

    copy = subparsers.add_parser(
        "copy-to-database", help="replace tables in the configured JDBC database"
    )
    copy.add_argument(
        "tables",
        nargs="*",
        help="stored tables; by default the star, with its constraints",
    )
    copy.add_argument(
        "--output-dir", required=True, help="folder of the warehouse's tables"
    )
    copy.set_defaults(action=_cmd_copy)

    load = subparsers.add_parser(
        "load-database",
        help="audit, clean and load the star from the database's staging",
    )
    load.add_argument(
        "--output-dir",
        required=True,
        help="folder for the quality report and the star's checks",
    )
    load.set_defaults(action=_cmd_load_database)

    truncate = subparsers.add_parser(
        "truncate",
        parents=[warehouse_options],
        help="empty a star table and those that refer to it",
    )
    truncate.add_argument("table", choices=list(STAR_SCHEMA))
    truncate.set_defaults(action=_cmd_truncate)

    reset = subparsers.add_parser(
        "reset",
        parents=[warehouse_options],
        help="drop the star's tables and create them empty",
    )
    reset.set_defaults(action=_cmd_reset)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:30}{inspect.getdoc(QUERIES[name]).splitlines()[0]}"
                for name in sorted(QUERIES)
            )
        )
        return
    if arguments.command == "run":
        parameters = inspect.signature(QUERIES[arguments.name]).parameters
        if arguments.output_dir and "output_dir" not in parameters:
            parser.error(f"{arguments.name} keeps no tables; use --save for its result")
        if arguments.run_at and "run_at" not in parameters:
            parser.error(f"{arguments.name} doesn't depend on the time")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        arguments.action(build_session(arguments.master), arguments)
    except (StarNotPublishedError, StaticSideChanged) as exc:
        raise SystemExit(str(exc)) from exc
