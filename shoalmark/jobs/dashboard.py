"""Build the dashboard's feed tables."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shoalmark.lake import FEEDS, Lake
from shoalmark.operators import explore
from shoalmark.operators.models import facts_of, to_monthly_mart
from shoalmark.sources.scratch import materialize, scratch_scope

N_FEEDS = 7


def refresh_dashboard(
    lake: Lake,
    occurrences: DataFrame,
    common_names: Sequence[str] | None = None,
    life_stages: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite all feeds, optionally filtered by common name and life stage. Return them keyed by name.

    The facet values and the timeline ignore the filters. One scan aggregates the table to per-dataset totals, which
    supply all metrics, facet values, counts and bin edges. The other four feeds each scan only the few columns they
    need, which is cheaper than caching the table. The feeds are written concurrently.
    """
    apply_filters = partial(
        explore.select_facets, common_names=common_names, life_stages=life_stages
    )
    sightings = explore.label_sightings(occurrences)
    futures = {}

    with scratch_scope(), ThreadPoolExecutor(N_FEEDS) as pool:

        def submit_feed(
            name: str, build_feed: Callable[[DataFrame], DataFrame], source: DataFrame
        ) -> None:
            write_feed = inheritable_thread_target(lake.spark)(
                lambda: lake.store(build_feed(source), FEEDS, name)
            )
            futures[name] = pool.submit(write_feed)

        submit_feed("map_points", explore.positions, apply_filters(sightings))
        submit_feed(
            "sst_depth_pairs", explore.temperature_depth_pairs, apply_filters(sightings)
        )
        submit_feed(
            "basin_timeline", explore.timeline, to_monthly_mart(facts_of(occurrences))
        )

        totals = materialize(explore.aggregate_dataset_totals(sightings))
        bounds = explore.extremes_from_totals(apply_filters(totals))
        submit_feed(
            "measure_histograms",
            partial(explore.histograms, extremes=bounds),
            apply_filters(sightings),
        )
        submit_feed(
            "headline_figures", explore.headline_from_totals, apply_filters(totals)
        )
        submit_feed("facet_values", explore.life_stage_choices, totals)
        submit_feed(
            "life_stage_counts", explore.life_stages_from_totals, apply_filters(totals)
        )
    return {name: future.result() for name, future in futures.items()}
