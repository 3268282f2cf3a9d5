"""Run the pipeline's jobs and the named queries."""

import argparse
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoalmark import plans
from shoalmark.jobs import bronze, scoring, silver, warehouse, weekly
from shoalmark.jobs.dashboard import refresh_dashboard
from shoalmark.lake import WAREHOUSE_TABLE, Lake
from shoalmark.operators.anomalies import THRESHOLD_STD
from shoalmark.operators.paging import MAX_RECORDS
from shoalmark.session import build_session
from shoalmark.sources.fetchers import Fetcher, ServiceFetcher, StoredPageFetcher
from shoalmark.sources.run_log import resolve_run_id
from shoalmark.sources.tables import read_table
from shoalmark.sources.taxa import species_keys, taxa_table

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace


def get_named_queries() -> dict[str, Query]:
    """Every query of the ``plans`` package, by name."""
    names = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    topics = [name for name in names if name != "inputs" and not name.endswith("_sql")]
    return {
        name: function
        for module in (
            importlib.import_module(f"{plans.__name__}.{topic}") for topic in topics
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def writes_to_lake(query: Query) -> bool:
    """Whether a named query runs a job whose output can be kept."""
    return "lake_dir" in inspect.signature(query).parameters


def _build_lake(args: Arguments) -> Lake:
    return Lake(build_session(args.master), args.lake, args.table)


def _taxa(lake: Lake, args: Arguments) -> DataFrame:
    return (
        read_table(lake.spark, args.input, "taxa")
        if args.input
        else taxa_table(lake.spark)
    )


def _build_fetcher(lake: Lake, args: Arguments) -> Fetcher:
    if args.service_url:
        return ServiceFetcher(
            args.service_url, args.run_day or datetime.datetime.now(datetime.UTC).date()
        )
    if not args.input:
        raise SystemExit("Give --service-url, or --input with a table of stored pages")
    return StoredPageFetcher(
        read_table(lake.spark, args.input, "api_pages"), args.run_day
    )


def _refresh(args: Arguments) -> None:
    """Run, or resume, the whole weekly refresh; exit with status 1 if a fetch or a data check fails."""
    lake = _build_lake(args)
    run_id = resolve_run_id(args.run_id)
    strict = not args.tolerate_failed_fetches
    run = weekly.WeeklyRun(
        lake,
        _build_fetcher(lake, args),
        _taxa(lake, args),
        run_id,
        args.max_records,
        strict,
    )
    run.advance(args.until)


def _land(args: Arguments) -> None:
    """Fetch the listed taxa and land their raw records."""
    lake = _build_lake(args)
    bronze.ingest(lake, _build_fetcher(lake, args), _taxa(lake, args), args.max_records)


def _clean(args: Arguments) -> None:
    """Clean landed records, or a folder of chunk files, into the cleaned table."""
    lake = _build_lake(args)
    species = args.species or species_keys(_taxa(lake, args))
    if args.chunks:
        silver.clean_chunk_files(lake, args.chunks, species, args.run_day, args.strict)
    else:
        silver.clean_landed(lake, species, args.run_day)


def _load(args: Arguments) -> None:
    """Load the cleaned species into the warehouse table."""
    lake = _build_lake(args)
    loaded = warehouse.load_warehouse(
        lake, silver.silver_table(lake).read(), species_keys(_taxa(lake, args))
    )
    log.info("%s holds %d rows", lake.table, loaded.count())


def _model(args: Arguments) -> None:
    """Build the models over the warehouse table and store the mart."""
    warehouse.build_mart(_build_lake(args))


def _check(args: Arguments) -> None:
    """Run the data checks; exit with status 1 if any fails."""
    warehouse.check_warehouse(_build_lake(args))


def _score(args: Arguments) -> None:
    """Score the stored mart for unusual months."""
    lake = _build_lake(args)
    scoring.score_mart(lake, warehouse.read_mart(lake), args.run_id, args.threshold_std)


def _report(args: Arguments) -> None:
    """Print the anomaly report of the last scoring run."""
    lake = _build_lake(args)
    scoring.write_report(lake)
    for row in scoring.read_report(lake).orderBy("place").toLocalIterator():
        print(row.line)


def _dashboard(args: Arguments) -> None:
    """Write the dashboard's feeds."""
    lake = _build_lake(args)
    refresh_dashboard(
        lake, warehouse.read_warehouse(lake), args.common_names, args.life_stages
    )


def _queries(args: Arguments) -> None:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: Arguments) -> None:
    """Run a named query over the input tables."""
    query = get_named_queries()[args.name]
    options = {"lake_dir": args.lake} if args.lake else {}
    if options and not writes_to_lake(query):
        raise SystemExit(f"{args.name} runs no job, so it has no use for --lake")
    result = query(build_session(args.master), args.input, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoalmark", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Arguments], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    lake, taxa, service, run_id = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    lake.add_argument(
        "--lake", required=True, help="the folder that the jobs write into"
    )
    lake.add_argument(
        "--table", default=WAREHOUSE_TABLE, help="catalog name of the warehouse table"
    )
    taxa.add_argument(
        "--input",
        help="folder of input tables; without it, the four sea turtles are the taxa",
    )
    service.add_argument(
        "--service-url",
        help="the paged record service; without it, stored pages are replayed",
    )
    service.add_argument(
        "--run-day",
        type=datetime.date.fromisoformat,
        help="by default today, or all stored days",
    )
    service.add_argument(
        "--max-records",
        type=int,
        default=MAX_RECORDS,
        help="the cap on the records of one fetch",
    )
    run_id.add_argument(
        "--run-id", help="name of the run; that of an interrupted run resumes it"
    )

    refresh = command(_refresh, lake, taxa, service, run_id)
    refresh.add_argument("--until", choices=weekly.STAGES, default="report")
    refresh.add_argument(
        "--tolerate-failed-fetches",
        action="store_true",
        help="go on with the fetches that succeed",
    )
    command(_land, lake, taxa, service)
    clean = command(_clean, lake, taxa)
    clean.add_argument(
        "--chunks",
        help="clean the JSON array files under this folder instead of the landed records",
    )
    clean.add_argument(
        "--strict", action="store_true", help="fail on a broken chunk file"
    )
    clean.add_argument("--species", nargs="+", help="only these species")
    clean.add_argument(
        "--run-day",
        type=datetime.date.fromisoformat,
        help="by default each species' latest",
    )
    command(_load, lake, taxa)
    command(_model, lake)
    command(_check, lake)
    command(_score, lake, run_id).add_argument(
        "--threshold-std", type=float, default=THRESHOLD_STD
    )
    command(_report, lake)
    dashboard = command(_dashboard, lake)
    dashboard.add_argument("--common-names", nargs="*", help="by default all")
    dashboard.add_argument("--life-stages", nargs="*", help="by default all")
    command(_queries)
    query = command(_query)
    query.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")
    query.add_argument("--input", required=True, help="folder of input tables")
    query.add_argument(
        "--lake",
        help="for a query that runs a job or a stream: where to keep its tables and state",
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoalmark").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        warehouse.QualityGateFailed,
        silver.BrokenFiles,
        bronze.FetchFailed,
    ) as refusal:
        log.error("%s: %s", type(refusal).__name__, refusal)
        return 1
    return 0
