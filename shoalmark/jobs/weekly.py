"""The weekly refresh pipeline: land, clean, load, model, check, score and report.

Each stage reads only the stored output of the previous stage and writes a completion marker when it finishes. A rerun
with the same run ID resumes after the last marker, so partial output is overwritten and never read.
"""

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by
from pyspark.sql.types import StructType

from shoalmark.jobs import bronze, scoring, silver, warehouse
from shoalmark.lake import PROGRESS, SCORING_LOG, WAREHOUSE_TABLE, Lake
from shoalmark.operators.paging import MAX_RECORDS
from shoalmark.sources.fetchers import Fetcher, StoredPageFetcher
from shoalmark.sources.run_log import resolve_run_id
from shoalmark.sources.scratch import materialize, scratch_scope
from shoalmark.sources.tables import empty_table, read_table
from shoalmark.sources.taxa import species_keys

log = logging.getLogger(__name__)

STAGES = ("land", "clean", "load", "model", "check", "score", "report")

_SCHEDULE_SCHEMA = (
    "run_date date, outcome string, n_fetches bigint, n_failed bigint, total_rows bigint, n_sightings bigint, "
    "n_run_records bigint, report_total string"
)


@dataclass(frozen=True)
class WeeklyRun:
    """A single run of the weekly refresh, with one method per stage. In strict mode, any failed fetch fails the run."""

    lake: Lake
    fetcher: Fetcher
    taxa: DataFrame
    run_id: str
    max_records: int = MAX_RECORDS
    strict: bool = False

    def land(self) -> None:
        bronze.ingest(self.lake, self.fetcher, self.taxa, self.max_records, self.strict)

    def clean(self) -> None:
        silver.clean_landed(self.lake, species_keys(self.taxa))

    def load(self) -> None:
        warehouse.load_warehouse(
            self.lake, silver.silver_table(self.lake).read(), species_keys(self.taxa)
        )

    def model(self) -> None:
        warehouse.build_mart(self.lake)

    def check(self) -> None:
        warehouse.check_warehouse(self.lake)

    def score(self) -> None:
        scoring.score_mart(self.lake, warehouse.read_mart(self.lake), self.run_id)

    def report(self) -> None:
        scoring.write_report(self.lake)

    def advance(self, until: str = STAGES[-1]) -> list[str]:
        """Run the pending stages up to and including ``until``, and return their names."""
        markers = self.lake.folder(PROGRESS, resolve_run_id(self.run_id))
        pending_stages = [
            stage
            for stage in STAGES[: STAGES.index(until) + 1]
            if not markers.exists(f"{stage}.done")
        ]
        # A resumed run may be using a new catalog that does not have the views yet.
        catalog = self.lake.spark.catalog
        views = warehouse.model_views(self.lake)
        if markers.exists("model.done") and not catalog.tableExists(views.mart):
            warehouse.publish_models(self.lake)
        for stage in pending_stages:
            with scratch_scope():
                _run_with_retry(getattr(self, stage))
            markers.publish_text(f"{stage}.done", "")
            log.info("Run %s finished stage %s", self.run_id, stage)
        return pending_stages


def _run_with_retry(stage: Callable[[], None]) -> None:
    try:
        stage()
    except (warehouse.QualityGateFailed, bronze.FetchFailed):
        raise
    except Exception:
        log.exception("A stage failed; trying it once more")
        stage()


def run_weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_id: str | None = None,
    fetcher: Fetcher | None = None,
    until: str = STAGES[-1],
    table: str = WAREHOUSE_TABLE,
    max_records: int = MAX_RECORDS,
    strict: bool = False,
) -> list[str]:
    """Refresh the lake at ``output_dir`` for the taxa in ``input_dir``. Returns the stages that ran.

    Pages come from ``fetcher``, which defaults to reading ``api_pages`` in ``input_dir``. Pass the ID of an interrupted
    run to resume it. A failed data quality check raises ``QualityGateFailed`` before anything is scored. In strict mode,
    a failed fetch raises ``FetchFailed`` before any data is landed or any stage is marked complete.
    """
    fetcher = fetcher or StoredPageFetcher(read_table(spark, input_dir, "api_pages"))
    taxa = read_table(spark, input_dir, "taxa")
    run = WeeklyRun(
        Lake(spark, output_dir, table),
        fetcher,
        taxa,
        resolve_run_id(run_id),
        max_records,
        strict,
    )
    return run.advance(until)


def run_for_day(
    lake: Lake, input_dir: str, run_day: datetime.date, tolerate_failures: bool = False
) -> list[str]:
    """Run or resume one day's refresh from its stored pages. A failed fetch raises unless ``tolerate_failures``."""
    fetcher = StoredPageFetcher(read_table(lake.spark, input_dir, "api_pages"), run_day)
    options = {"table": lake.table, "strict": not tolerate_failures}
    return run_weekly_refresh(
        lake.spark, input_dir, lake.root, run_day.isoformat(), fetcher, **options
    )


def _describe_run(lake: Lake, run_day: datetime.date, outcome: str) -> DataFrame:
    """Return a one-row summary of the day's fetch audit and the currently stored mart, run log and report."""
    audit = bronze.read_audit(lake).filter(col("run_date") == run_day)
    mart = warehouse.read_mart(lake)
    metrics = [
        audit.agg(count("*")),
        audit.agg(count_if(col("outcome") == "failed")),
        mart.agg(count("*")),
        mart.agg(coalesce(F.sum("sighting_count"), lit(0))),
        lake.read(SCORING_LOG).agg(count("*")),
        scoring.read_report(lake).agg(max_by("line", "place")),
    ]
    summary = lake.spark.range(1).select(
        lit(run_day), lit(outcome), *(metric.scalar() for metric in metrics)
    )
    return summary.toDF(*StructType.fromDDL(_SCHEDULE_SCHEMA).names)


def replay_schedule(lake: Lake, input_dir: str) -> DataFrame:
    """Run the refresh for each run date in the stored pages, in order, and summarize the lake after each run.

    The first run tolerates failed fetches because there is no existing data to protect. In later runs, a failed fetch
    leaves the last successful results in place and the replay continues with the next date.
    """
    run_dates = (
        read_table(lake.spark, input_dir, "api_pages")
        .select("run_date")
        .distinct()
        .collect()
    )
    runs = empty_table(lake.spark, StructType.fromDDL(_SCHEDULE_SCHEMA))
    for index, (run_date,) in enumerate(sorted(run_dates)):
        try:
            run_for_day(lake, input_dir, run_date, tolerate_failures=index == 0)
            outcome = "finished"
        except bronze.FetchFailed as error:
            log.error("The run of %s failed: %s", run_date, error)
            outcome = "failed"
        runs = runs.unionByName(materialize(_describe_run(lake, run_date, outcome)))
    return runs
