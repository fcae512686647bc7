"""Command-line interface for running, repairing and querying the pipeline."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from vanehouse import catalog, schemas
from vanehouse.analytics.reports import run_sql_query
from vanehouse.data_folder import Installation
from vanehouse.monitoring import integrity
from vanehouse.plans import adopted, ingestion, pipeline, upkeep
from vanehouse.plans.warehouse import Folders, TableNames, Warehouse
from vanehouse.session import build_session
from vanehouse.sources import audit_log, bundles, landing, service
from vanehouse.sources.tables import Table
from vanehouse.streaming import layers
from vanehouse.streaming.runner import StreamRunner

_LOGGER = logging.getLogger(__name__)

Options = argparse.Namespace

_LAYERS = ("bronze", "silver_hourly", "silver_daily", "gold_daily", "gold_weekly")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a stage failed or no documents landed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vanehouse").setLevel(logging.INFO)
    try:
        options.action(options)
    except argparse.ArgumentTypeError as exc:
        parser.error(str(exc))
    except pipeline.StageFailedError:
        _LOGGER.exception("The run failed. Start it again once the cause is fixed.")
        return 1
    except ingestion.NoDocumentsLandedError as exc:
        _LOGGER.error("%s. The audit log has the reasons.", exc)
        return 1
    return 0


def _run(options: Options) -> None:
    """Fetch forecasts for all locations and process them through every layer."""
    now = datetime.now(UTC)
    table_names = TableNames(options.namespace)
    folders = Folders.under(options.home)
    report = pipeline.run(
        _get_responses(options, now), folders, table_names, now, options.service_url
    )
    report.outcomes.require_success()


def _run_ingest(options: Options) -> None:
    """Fetch, land and log forecasts for all locations without refreshing the layers."""
    responses = _get_responses(options, datetime.now(UTC))
    folders = Folders.under(options.home)
    audit_table = Table(
        responses.sparkSession, folders.audit_log, audit_log.AUDIT_LOG_LAYOUT
    )
    attempts = ingestion.ingest(
        responses, folders.landing, audit_table, options.service_url
    )
    ingestion.Outcomes.of(attempts).require_success()


def _refresh(options: Options) -> None:
    """Load landing files and refresh the layers."""
    warehouse = _warehouse(options)
    landing_dir = Folders.under(options.home).landing
    pipeline.refresh(
        warehouse,
        landing_dir,
        only=options.only,
        full=options.full,
        since=options.since,
    )


def _follow(options: Options) -> None:
    """Stream landing files through all layers as they arrive."""
    warehouse = _warehouse(options)
    landing_stream = landing.stream_folder(
        warehouse.spark, Folders.under(options.home).landing
    )
    runner = StreamRunner(f"{options.home}/stream_checkpoint", options.interval)
    layers.landing_to_gold(landing_stream, warehouse, runner).awaitTermination()


def _backfill(options: Options) -> None:
    """Backfill hourly silver from bronze for a date range and update gold."""
    pipeline.backfill(_warehouse(options), *_get_date_range(options))


def _retract(options: Options) -> None:
    """Roll back the loads in a date range across all layers."""
    upkeep.retract_loads(_warehouse(options), *_get_date_range(options))


def _archive(options: Options) -> None:
    """Move bronze documents that contribute no silver rows to the archive."""
    upkeep.archive_superseded(_warehouse(options))


def _refresh_tables(options: Options) -> None:
    """Refresh layers stored as catalog tables managed by another application."""
    adopted.refresh(
        build_session(),
        TableNames(None, *(getattr(options, layer) for layer in _LAYERS)),
    )


def _compact(options: Options) -> None:
    """Copy landing files into compacted daily bundles and summarize each bundle."""
    table = Table(build_session(), f"{options.home}/bundles", bundles.BUNDLES_LAYOUT)
    bundles.compact_folder(table, Folders.under(options.home).landing)
    _write_or_show(
        bundles.summarize_bundles(table.read()).orderBy("fetch_day"), options
    )


def _verify(options: Options) -> None:
    """Compare each stored layer with a rebuild from its upstream layer."""
    discrepancies = integrity.count_discrepancies(
        Installation(build_session(), options.home).warehouse
    ).collect()
    for layer, missing, unexpected in discrepancies:
        print(f"{layer}: {missing} rows missing, {unexpected} unexpected")
    if any(missing or unexpected for _, missing, unexpected in discrepancies):
        raise SystemExit(
            "The layers disagree. Run refresh, with --full if that isn't enough."
        )


def _sql(options: Options) -> None:
    """Run a Spark SQL query with the five layers available by name."""
    installation = Installation(build_session(), options.home)
    snapshot = installation.as_of(options.as_of) if options.as_of else installation
    _write_or_show(
        run_sql_query(installation.spark, options.question, snapshot.layers()), options
    )


def _query(options: Options) -> None:
    """Run a named query against an installation or a directory of input tables."""
    query = catalog.QUERIES[options.name]
    try:
        kwargs = catalog.parse_arguments(query, options.parameters)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(exc) from exc
    _write_or_show(query(build_session(), options.folder, **kwargs), options)


def _list(options: Options) -> None:
    """List the named queries, or describe one of them."""
    if options.name is None:
        for name, query in catalog.QUERIES.items():
            print(f"{name:30} {catalog.summary(query)}")
        return
    query = catalog.QUERIES[options.name]
    print(inspect.getdoc(query))
    for name, parameter in catalog.parameters(query).items():
        print(f"  {name}={parameter.default}")


def _get_responses(options: Options, now: datetime) -> DataFrame:
    spark = build_session()
    if options.responses:
        return spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(options.responses)
    return ingestion.collect_responses(
        Installation(spark, options.home).locations,
        options.collector,
        now,
        options.service_url,
        settings=dict(options.setting),
        days=options.forecast_days,
    )


def _get_date_range(options: Options) -> tuple[date, date]:
    if options.first > options.last:
        raise argparse.ArgumentTypeError("The first date is after the last")
    return options.first, options.last


def _warehouse(options: Options) -> Warehouse:
    root = Folders.under(options.home).warehouse
    warehouse = Warehouse(build_session(), root, TableNames(options.namespace))
    warehouse.create()
    return warehouse


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    home_args, table_args, date_args, fetch_args, output_args = parent_parsers
    home_args.add_argument("home", help="the installation's folder")
    table_args.add_argument(
        "--namespace", help="also register the layers in this catalog schema"
    )
    date_args.add_argument("first", type=date.fromisoformat)
    date_args.add_argument("last", type=date.fromisoformat)
    fetch_args.add_argument(
        "--collector", default="default", help="names its landing subfolder"
    )
    fetch_args.add_argument("--service-url", default=service.SERVICE_URL)
    fetch_args.add_argument("--forecast-days", type=int, default=service.FORECAST_DAYS)
    fetch_args.add_argument(
        "--setting",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="request other variables or units in this run",
    )
    fetch_args.add_argument(
        "--responses", help="take these recorded responses instead of fetching"
    )
    output_args.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="vanehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = catalog.summary(action)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, home_args, fetch_args, table_args)
    add_command("ingest", _run_ingest, home_args, fetch_args)
    refresh = add_command("refresh", _refresh, home_args, table_args)
    stages = pipeline.REFRESH_STAGES
    refresh.add_argument("--only", nargs="+", choices=stages, default=stages)
    refresh.add_argument(
        "--full", action="store_true", help="go through all of bronze again"
    )
    refresh.add_argument(
        "--since", type=date.fromisoformat, help="skip earlier days' folders"
    )
    follow = add_command("follow", _follow, home_args, table_args)
    follow.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    add_command("backfill", _backfill, home_args, date_args, table_args)
    add_command("retract", _retract, home_args, date_args, table_args)
    add_command("archive", _archive, home_args, table_args)
    refresh_tables = add_command("refresh-tables", _refresh_tables)
    for layer in _LAYERS:
        refresh_tables.add_argument(layer, help="the table's name in the catalog")
    add_command("compact", _compact, home_args, output_args)
    add_command("verify", _verify, home_args)
    sql = add_command("sql", _sql, home_args, output_args)
    sql.add_argument("question")
    sql.add_argument(
        "--as-of", type=datetime.fromisoformat, help="count only loads up to then"
    )
    query = add_command("query", _query, output_args)
    query.add_argument("name", choices=catalog.QUERIES, metavar="name")
    query.add_argument("folder")
    query.add_argument("parameters", nargs="*", metavar="parameter=value")
    add_command("list", _list).add_argument(
        "name", nargs="?", choices=catalog.QUERIES, metavar="name"
    )
    return parser
