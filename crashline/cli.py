"""The command line: `python -m crashline COMMAND`. The exit status is 1 if a load publishes no rows or stops early."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from crashline import schemas
from crashline.plans.cleaning import DEFAULT_CUTOFF
from crashline.plans.incidents import DEFAULT_TABLE, INJURY_SUMMARY_SQL, Published
from crashline.plans.monthly import MonthlyIncidents
from crashline.plans.run import (
    RunSettings,
    RunStopped,
    Warehouse,
    publish_to_database,
    run_all,
)
from crashline.registry import get_all_queries
from crashline.reports.folder import REPORTS
from crashline.session import start_session
from crashline.sinks.database import Database
from crashline.sources.exports import read_exports, read_exports_stream
from crashline.streaming.bursts import StreetBursts
from crashline.streaming.counts import CauseReport, CurrentSeverity, DailyEnvironment
from crashline.streaming.landing import (
    start_export_ingestion,
    start_feed_ingestion,
    start_incidents_refresh,
)
from crashline.streaming.runner import read_feed_stream

_DATASETS = ("crashes", "people")
_CRASH_FEED_JOBS = {
    "environment": DailyEnvironment,
    "bursts": StreetBursts,
    "severity": CurrentSeverity,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crashline").setLevel(logging.INFO)
    try:
        result = options.command(start_session(), options)
    except RunStopped as stop:
        print(stop)
        return 1
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(options.show, truncate=False)
    elif result is not None:
        print(result)
    return int(isinstance(result, Published) and not result.succeeded)


def run(spark: SparkSession, options: Namespace):
    """land both kinds of export, publish the incidents and write every report"""
    return run_all(spark, RunSettings.from_toml(options.settings), options.stop_after)


def seed(spark: SparkSession, options: Namespace):
    """start a landing table from Parquet rows that were landed elsewhere"""
    table = _get_landing_table(spark, options)
    return (
        table.adopt(options.source)
        if options.in_place
        else table.seed(spark.read.parquet(options.source))
    )


def land_files(spark: SparkSession, options: Namespace):
    """land JSON or JSON Lines exports of crashes, or CSV exports of people, of any size"""
    exports = read_exports(spark, options.source, options.order)
    if options.side == "people":
        return _get_landing_table(spark, options).land_files(
            exports, replace=not options.append
        )
    return _get_landing_table(spark, options).land_files(exports)


def land_feed(spark: SparkSession, options: Namespace):
    """land the rows of a Parquet feed"""
    table = _get_landing_table(spark, options)
    return table.land_feed(spark.read.schema(table.feed_schema).parquet(options.source))


def amend(spark: SparkSession, options: Namespace):
    """merge a crash feed so that the latest amendment of each record wins"""
    feed = spark.read.schema(schemas.CRASH_FEED).parquet(options.source)
    return _get_warehouse(spark, options).crashes.merge_amendments(feed)


def rejected(spark: SparkSession, options: Namespace):
    """list the rejected export files or feed rows, with the reason"""
    table = _get_landing_table(spark, options)
    return (
        table.quarantine()
        if options.kind == "rows"
        else table.files().filter("status != 'ok'")
    )


def find(spark: SparkSession, options: Namespace):
    """fetch the landed rows of some crash ids"""
    return _get_landing_table(spark, options).find(*options.crash_ids)


def compact(spark: SparkSession, options: Namespace):
    """rewrite a landing table's many small deliveries as one"""
    return _get_landing_table(spark, options).compact()


def publish(spark: SparkSession, options: Namespace):
    """bring the incidents table up to date with the landing tables"""
    warehouse = _get_warehouse(spark, options)
    if options.from_tables:
        return warehouse.incidents.rebuild(
            *map(spark.table, options.from_tables), options.cutoff
        )
    return warehouse.incidents.refresh(
        warehouse.crashes, warehouse.people, options.cutoff, options.full
    )


def publish_database(spark: SparkSession, options: Namespace):
    """copy the incidents table to the relational database of the session's settings"""
    return publish_to_database(
        _get_warehouse(spark, options).incidents.read(), Database.from_session(spark)
    )


def backfill(spark: SparkSession, options: Namespace):
    """move the cutoff of the incidents that are stored by month, publishing them first if need be"""
    warehouse = _get_warehouse(spark, options)
    landed = warehouse.crashes.rows(), warehouse.people.rows()
    table = MonthlyIncidents(spark, f"{options.warehouse}/incidents_by_month")
    if options.full or table.folder.latest().number == 0:
        table.publish(*landed, options.cutoff)
    return table.backfill(*landed, options.cutoff).orderBy("crash_month")


def write_reports(spark: SparkSession, options: Namespace):
    """write all standard reports from the published incidents"""
    warehouse = _get_warehouse(spark, options)
    return warehouse.reports.write(warehouse.incidents.read())


def report(spark: SparkSession, options: Namespace):
    """read a written report, in its order"""
    rows = _get_warehouse(spark, options).reports.read(options.name)
    order = [name for name in rows.columns if name.endswith("_pos")]
    return rows.orderBy(*order) if order else rows


def sql(spark: SparkSession, options: Namespace):
    """run a SQL query on the published incidents"""
    return _get_warehouse(spark, options).incidents.query(options.statement)


def sql_script(spark: SparkSession, options: Namespace):
    """run a file of SQL queries on the published incidents and store every result"""
    _get_warehouse(spark, options).incidents.run_script(
        Path(options.script).read_text(encoding="utf-8"), options.results
    )


def stream_files(spark: SparkSession, options: Namespace):
    """land the export files that appear in a folder"""
    exports = read_exports_stream(spark, options.source, options.order)
    start_export_ingestion(
        exports, _get_landing_table(spark, options), options.every
    ).awaitTermination()


def stream_feed(spark: SparkSession, options: Namespace):
    """land the feed rows that appear in a folder"""
    table = _get_landing_table(spark, options)
    start_feed_ingestion(
        read_feed_stream(spark, options.source, table.feed_schema), table, options.every
    ).awaitTermination()


def stream_incidents(spark: SparkSession, options: Namespace):
    """land both feeds as they appear and keep the incidents table current"""
    crashes = read_feed_stream(spark, options.crash_feed, schemas.CRASH_FEED)
    people = read_feed_stream(spark, options.people_feed, schemas.PEOPLE_FEED)
    start_incidents_refresh(
        crashes, people, _get_warehouse(spark, options), options.cutoff, options.every
    ).awaitTermination()


def stream_report(spark: SparkSession, options: Namespace):
    """keep a live report current: 'causes' follows the people feed, the others the crash feed"""
    location = f"{options.warehouse}/live/{options.name}"
    if options.name == "causes":
        table = CauseReport(
            spark, location, _get_warehouse(spark, options).crashes.rows()
        )
        schema = schemas.PEOPLE_FEED
    else:
        table = _CRASH_FEED_JOBS[options.name](spark, location)
        schema = schemas.CRASH_FEED
    table.follow(
        read_feed_stream(spark, options.source, schema), options.every
    ).awaitTermination()
    return table.read()


def query(spark: SparkSession, options: Namespace):
    """run a ready-made query on the tables of a data folder"""
    return get_all_queries()[options.name](spark, options.data_dir)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.table)


def _get_landing_table(spark: SparkSession, options: Namespace):
    return getattr(_get_warehouse(spark, options), options.side)


def _build_parser() -> argparse.ArgumentParser:
    def argument(name: str, **settings) -> argparse.ArgumentParser:
        holder = argparse.ArgumentParser(add_help=False)
        holder.add_argument(name, **settings)
        return holder

    def command(
        action: Callable, *arguments: argparse.ArgumentParser, **settings
    ) -> None:
        name = action.__name__.replace("_", "-")
        commands.add_parser(
            name, help=action.__doc__, parents=arguments, **settings
        ).set_defaults(command=action)

    parser = argparse.ArgumentParser(
        prog="crashline", description="Land, publish and analyse traffic crashes."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse = argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    warehouse.add_argument(
        "--table", default=DEFAULT_TABLE, help="the catalog name of the incidents table"
    )
    result = argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    result.add_argument("--show", type=int, default=50, help="how many rows to show")
    side = argument("side", choices=_DATASETS)
    source = argument("source", help="a file, folder or glob")
    cutoff = argument(
        "--cutoff",
        type=date.fromisoformat,
        default=DEFAULT_CUTOFF,
        help="the first day to keep",
    )
    full = argument("--full", action="store_true", help="rebuild everything")
    every = argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    from_tables = argument(
        "--from-tables",
        nargs=2,
        metavar=("CRASHES", "PEOPLE"),
        help="read catalog tables instead",
    )
    order = argument(
        "--order",
        choices=("name", "time"),
        default="name",
        help="which of two files counts as earlier",
    )
    append = argument(
        "--append",
        action="store_true",
        help="keep the people of earlier files with the same name",
    )
    in_place = argument(
        "--in-place", action="store_true", help="use the files where they are"
    )
    queries = get_all_queries()

    command(
        run,
        argument("settings", help="a TOML file"),
        argument("--stop-after", type=int, metavar="INSTALMENTS"),
    )
    command(seed, side, source, warehouse, in_place)
    command(land_files, side, source, warehouse, order, append)
    command(land_feed, side, source, warehouse)
    command(amend, source, warehouse)
    command(
        rejected, side, argument("kind", choices=("files", "rows")), warehouse, result
    )
    command(find, side, argument("crash_ids", nargs="+"), warehouse, result)
    command(compact, side, warehouse)
    command(publish, warehouse, cutoff, full, from_tables)
    command(publish_database, warehouse)
    command(backfill, warehouse, cutoff, full, result)
    command(write_reports, warehouse)
    command(report, argument("name", choices=REPORTS), warehouse, result)
    command(
        sql,
        argument("statement", nargs="?", default=INJURY_SUMMARY_SQL),
        warehouse,
        result,
    )
    command(
        sql_script,
        argument("script", help="a SQL file"),
        argument("results", help="a folder"),
        warehouse,
    )
    command(stream_files, side, source, warehouse, order, every)
    command(stream_feed, side, source, warehouse, every)
    command(
        stream_incidents,
        argument("crash_feed"),
        argument("people_feed"),
        warehouse,
        cutoff,
        every,
    )
    command(
        stream_report,
        argument("name", choices=("causes", *_CRASH_FEED_JOBS)),
        source,
        warehouse,
        every,
        result,
    )
    command(
        query,
        argument("name", choices=queries, metavar="name"),
        argument("data_dir"),
        result,
        epilog="\n".join(
            f"{name}: {function.__doc__}" for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    return parser
