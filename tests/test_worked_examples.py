"""Queries on a handful of rows each, with results that were worked out by hand."""

import datetime
import math

import pytest

from shoalmark.plans import (
    audits,
    changes,
    dashboard,
    ingest,
    series,
    spatial,
    streams,
    warehouse,
)
from tests.support import (
    GREEN,
    LOGGERHEAD,
    WEEKS,
    assert_same_rows,
    make_chunk_file,
    make_timestamp,
    occurrence,
    raw_record,
    to_tuples,
    write_tables,
)

NORTH, NAME = "North Atlantic", "Chelonia mydas"
day = datetime.date.fromisoformat


def make_monthly_occurrences(counts: list[int], **fields) -> list[dict]:
    """So many occurrences in each month from January 2020 on."""
    dates = [
        f"{2020 + number // 12}-{number % 12 + 1}-1" for number in range(len(counts))
    ]
    return [
        occurrence(event_date=date, **fields)
        for date, count in zip(dates, counts)
        for _ in range(count)
    ]


def version(
    record_id: str, depth: float | None, first_week: int, end_week: int | None
) -> tuple:
    fields = (
        NAME,
        None,
        10.0,
        -70.0,
        "2020-01-05",
        depth,
        None,
        None,
        None,
        None,
        None,
    )
    return record_id, *fields, GREEN, WEEKS[first_week], end_week and WEEKS[end_week]


def make_basin_rule(rule_id: int, order: int, name: str, **bounds) -> dict:
    return {
        "rule_id": rule_id,
        "rule_set": "own",
        "rule_order": order,
        "basin_name": name,
        **bounds,
    }


def make_basin_outline(outline_id: int, *corners) -> dict:
    return {
        "outline_id": outline_id,
        "basin_name": "Bay",
        "corners": [{"lon": x, "lat": y} for x, y in corners],
    }


# Record a is corrected in the second week; b vanishes then and returns in the third.
THREE_WEEK_RECORDS = [
    raw_record("a"),
    raw_record("b"),
    raw_record("a", 1, depth=5.0),
    raw_record("a", 2, depth=5.0),
    raw_record("b", 2),
]

# For each query, its input tables and its rows.
EXAMPLES = {
    ingest.stage_counts: (
        {
            "bronze_records": [
                raw_record(None),
                raw_record("a"),
                raw_record("b", eventdate="2020"),
                raw_record("c"),
                raw_record("c", decimallatitude=-95.0),
            ]
        },
        [(GREEN, WEEKS[0], 5, 4, 3, 2, 1)],
    ),
    ingest.raw_quality_checks: (
        {
            "bronze_records": [
                raw_record(None, basisofrecord="humanobservation"),
                raw_record("", decimallatitude=math.nan, eventdate=None),
            ]
        },
        [
            (GREEN, WEEKS[0], "not_null", "id", 2, 1, False),
            (GREEN, WEEKS[0], "not_null", "decimallatitude", 2, 0, True),
            (GREEN, WEEKS[0], "not_null", "decimallongitude", 2, 0, True),
            (GREEN, WEEKS[0], "not_null", "eventdate", 2, 1, False),
            (GREEN, WEEKS[0], "not_null", "scientificname", 2, 0, True),
            (GREEN, WEEKS[0], "accepted_values", "basisofrecord", 2, 1, False),
        ],
    ),
    ingest.bronze_schema_drift: (
        {
            "bronze_files": [
                make_chunk_file(
                    f"{GREEN}/2026/02/01/1.json",
                    '[{"id": "a", "id": "b", "sst": 1.5}, {"id": "c"}]',
                ),
                make_chunk_file(
                    f"{GREEN}/2026/02/08/1.json", '[{"id": "a", "sst": "1.5"}]'
                ),
            ]
        },
        [
            (GREEN, WEEKS[0], "id", "string", 2, None),
            (GREEN, WEEKS[0], "sst", "number", 1, None),
            (GREEN, WEEKS[1], "id", "string", 1, 2),
            (GREEN, WEEKS[1], "sst", "number", 0, 1),
            (GREEN, WEEKS[1], "sst", "string", 1, 0),
        ],
    ),
    warehouse.mart_rollup: (
        {
            "occurrences": [
                occurrence(depth=1.0),
                occurrence(depth=3.0),
                occurrence(depth=8.0, event_date="2021-1-1", dataset_id="d2"),
                occurrence(longitude=50.0, dataset_id=None),
            ]
        },
        [
            ("year", NORTH, GREEN, 2020, 2, 1, None, None, 2.0),
            ("year", NORTH, GREEN, 2021, 1, 1, None, None, 8.0),
            ("year", "Indian Ocean", GREEN, 2020, 1, 0, None, None, None),
            ("species", NORTH, GREEN, None, 3, 2, None, None, 4.0),
            ("species", "Indian Ocean", GREEN, None, 1, 0, None, None, None),
            ("basin", NORTH, None, None, 3, 2, None, None, 4.0),
            ("basin", "Indian Ocean", None, None, 1, 0, None, None, None),
            ("total", None, None, None, 4, 2, None, None, 4.0),
        ],
    ),
    warehouse.recovered_monthly_counts: (
        {
            "occurrences": [
                occurrence(event_date=text)
                for text in (
                    "2020-1-5",
                    "2020-1-31T23:00",
                    "2020-01",
                    "2020-1-1/2020-1-9",
                    "2020-1-9/2020-2-1",
                    "2020",
                )
            ]
        },
        [(NORTH, NAME, 2020, 1, 4, 3)],
    ),
    dashboard.facet_cube: (
        {
            "occurrences": [
                occurrence(life_stage="adult", depth=2.0),
                occurrence(depth=4.0),
                occurrence(latitude=None),
            ]
        },
        [
            ("Green Turtle", "adult", 1, None, 2.0, 1),
            ("Green Turtle", "Unknown", 1, None, 4.0, 1),
            ("Green Turtle", None, 2, None, 3.0, 1),
            (None, "adult", 1, None, 2.0, 1),
            (None, "Unknown", 1, None, 4.0, 1),
            (None, None, 2, None, 3.0, 1),
        ],
    ),
    dashboard.map_grid_pyramid: (
        {
            "occurrences": [
                occurrence(latitude=north, longitude=-0.5)
                for north in (1.0, 1.125, 91.0)
            ]
        },
        [
            (0, -1, 0, "Green Turtle", 2, 1.0625, -0.5),
            (1, -1, 0, "Green Turtle", 2, 1.0625, -0.5),
            (2, -1, 1, "Green Turtle", 2, 1.0625, -0.5),
            (3, -2, 4, "Green Turtle", 2, 1.0625, -0.5),
            (4, -8, 16, "Green Turtle", 1, 1.0, -0.5),
            (4, -8, 18, "Green Turtle", 1, 1.125, -0.5),
        ],
    ),
    changes.snapshot_changes: (
        {"bronze_records": THREE_WEEK_RECORDS},
        [
            (GREEN, WEEKS[1], "a", WEEKS[0], "changed", "depth"),
            (GREEN, WEEKS[1], "b", WEEKS[0], "removed", None),
            (GREEN, WEEKS[2], "b", WEEKS[1], "added", None),
        ],
    ),
    changes.occurrence_history: (
        {"bronze_records": THREE_WEEK_RECORDS},
        [
            version("a", None, 0, 1),
            version("a", 5.0, 1, None),
            version("b", None, 0, 1),
            version("b", None, 2, None),
        ],
    ),
    changes.mart_revisions: (
        {
            "bronze_records": [
                *THREE_WEEK_RECORDS,
                raw_record("c", 2, eventdate="2019-3-1"),
            ]
        },
        [
            (GREEN, WEEKS[1], NORTH, 2020, 1, 2, 1),
            (GREEN, WEEKS[2], NORTH, 2020, 1, 1, 2),
            (GREEN, WEEKS[2], NORTH, 2019, 3, 0, 1),
        ],
    ),
    audits.dataset_scorecard: (
        {
            "occurrences": [
                occurrence("a", sea_surface_temp=20.0, life_stage="adult"),
                occurrence("a", latitude=0.0, longitude=0.0, event_date="2021-2-3"),
                occurrence("b", latitude=math.nan, event_date="1999-1-1"),
                occurrence(None, longitude=200.0, event_date="2020"),
            ]
        },
        [("d1", 4, 2, 1, 1, 1, 1, 3, 3, 2, day("2020-01-05"), day("2021-02-03"))],
    ),
    audits.id_conflicts: (
        {
            "occurrences": [
                *(
                    occurrence(record_id)
                    for record_id in ("alone", "same", "other", "both", None, None)
                ),
                occurrence("same", depth=math.nan),
                occurrence("other", depth=1.0),
                occurrence("both", species_key=LOGGERHEAD),
            ]
        },
        [
            ("same", 2, 1, 1, "identical"),
            ("other", 2, 1, 2, "conflicting"),
            ("both", 2, 2, 1, "cross_species"),
        ],
    ),
    audits.species_name_audit: (
        {
            "occurrences": [
                occurrence(scientific_name=name)
                for name in (
                    " CHELONIA\xa0mydas",
                    "Chelonia mydas L.",
                    "Caretta caretta",
                    "Cheloniidae",
                    None,
                    None,
                )
            ]
        },
        [
            (GREEN, " CHELONIA\xa0mydas", "chelonia mydas", "match", 1, 1),
            (GREEN, "Chelonia mydas L.", "chelonia mydas l.", "variant", 1, 1),
            (GREEN, "Caretta caretta", "caretta caretta", "other_species", 1, 1),
            (GREEN, "Cheloniidae", "cheloniidae", "unrecognised", 1, 1),
            (GREEN, None, None, "missing", 2, 1),
        ],
    ),
    audits.cross_dataset_dedup: (
        {
            "occurrences": [
                occurrence(name, dataset_id=own)
                for name, own in zip("abcd", ["d1", "d2", "d2", None])
            ]
        },
        [
            (name, GREEN, day("2020-01-05"), 10.0, -70.0, own, 2)
            for name, own in zip("bcd", ["d2", "d2", None])
        ],
    ),
    audits.coordinate_repairs: (
        {
            "occurrences": [
                *[occurrence()] * 20,
                occurrence("swapped", latitude=-70.0, longitude=10.0),
                occurrence("flipped", longitude=70.0),
                occurrence("wrapped", longitude=290.0),
                occurrence("stray", longitude=0.0),
            ]
        },
        [
            ("swapped", GREEN, "d1", -70.0, 10.0, "swap", 10.0, -70.0, 1, 20),
            (
                "flipped",
                GREEN,
                "d1",
                10.0,
                70.0,
                "negate_longitude",
                10.0,
                -70.0,
                1,
                20,
            ),
            ("wrapped", GREEN, "d1", 10.0, 290.0, "wrap_longitude", 10.0, -70.0, 0, 20),
        ],
    ),
    spatial.custom_basin_mart: (
        {
            "occurrences": [
                occurrence(longitude=east) for east in (175.0, -170.0, 160.0, 0.0)
            ],
            "basin_rules": [
                make_basin_rule(1, 2, "East", min_lon=100.0),
                make_basin_rule(2, 1, "Dateline", min_lon=170.0, max_lon=-170.0),
            ],
        },
        [
            ("own", "Dateline", NAME, 2020, 1, 2, None, None, None),
            ("own", "East", NAME, 2020, 1, 1, None, None, None),
        ],
    ),
    spatial.outline_sightings: (
        {
            "occurrences": [
                occurrence(longitude=x, latitude=y, sea_surface_temp=10 * x)
                for x, y in ((1.0, 3.0), (3.0, 1.0), (3.0, 3.0))
            ],
            "basin_outlines": [
                make_basin_outline(1, (0, 0), (4, 0), (4, 2), (2, 2), (2, 4), (0, 4)),
                make_basin_outline(2, (0, 0), (9, 9)),
            ],
        },
        [(1, "Bay", 2, 1, 1, 20.0), (2, "Bay", 0, 0, 0, None)],
    ),
    spatial.core_habitat_cells: (
        {
            "occurrences": [
                occurrence(latitude=y, longitude=0.0)
                for y in [0.0] * 11 + [0.5, 1.0] * 4 + [-0.1]
            ]
        },
        [
            (GREEN, 0, 0, 11, 1, 0.0, "core"),
            (GREEN, 0, 1, 4, 2, 0.55, "home"),
            (GREEN, 0, 2, 4, 2, 0.55, "home"),
            (GREEN, 0, -1, 1, 4, 0.95, "fringe"),
        ],
    ),
    series.eligible_series: (
        {
            "occurrences": make_monthly_occurrences([1, 0, 0, 2, 0, 1])
            + make_monthly_occurrences([1] * 24, scientific_name="Other")
        },
        [
            (NORTH, NAME, 3, day("2020-01-01"), day("2020-06-01"), 3, 2, False),
            (NORTH, "Other", 24, day("2020-01-01"), day("2021-12-01"), 0, 0, True),
        ],
    ),
    series.calendar_series: (
        {"occurrences": make_monthly_occurrences([2, *[0] * 10, 1, 5])},
        [
            (NORTH, NAME, day("2020-01-01"), 2, None, None),
            *(
                (NORTH, NAME, datetime.date(2020, month, 1), 0, None, None)
                for month in range(2, 12)
            ),
            (NORTH, NAME, day("2020-12-01"), 1, None, 3),
            (NORTH, NAME, day("2021-01-01"), 5, 2, 6),
        ],
    ),
    series.seasonal_profile: (
        {
            "occurrences": make_monthly_occurrences(
                [1, 2, *[0] * 10, 1], sea_surface_temp=20.0
            )
        },
        [
            (NORTH, GREEN, 1, 2, 2, 0.5, 20.0, True),
            (NORTH, GREEN, 2, 2, 1, 0.5, 20.0, False),
            *((NORTH, GREEN, month, 0, 0, 0.0, None, False) for month in range(3, 13)),
        ],
    ),
    series.sighting_trends: (
        {
            "occurrences": make_monthly_occurrences(
                [2] * 12 + [1] * 2 + [3] * 4 + [4] * 6
            )
        },
        [(NORTH, NAME, 12, 8, 1.5)],
    ),
    series.level_shifts: (
        {"occurrences": make_monthly_occurrences([1] * 14 + [3, 5] * 6)},
        [(NORTH, NAME, day("2021-03-01"), 1.0, 4.0)],
    ),
    series.sst_count_correlation: (
        {
            "occurrences": [
                occurrence(event_date=f"2020-{month}-1", sea_surface_temp=20.0 + month)
                for month in (1, 1, 1, 1, 2, 3, 3, 4, 4, 4)
            ]
        },
        [
            (NORTH, GREEN, 0, 4, -0.2),
            (NORTH, GREEN, 1, 3, 1.0),
            (NORTH, GREEN, 2, 2, None),
            (NORTH, GREEN, 3, 1, None),
        ],
    ),
    series.season_timing: (
        {
            "occurrences": [
                occurrence(event_date="2020-01-10"),
                occurrence(event_date="2021-01-30"),
            ]
        },
        [
            (NORTH, GREEN, 2020, 1, 10.0, 1.0, -10.0),
            (NORTH, GREEN, 2021, 1, 30.0, 1.0, 10.0),
        ],
    ),
    series.detection_rates: (
        {
            "occurrences": [
                *[occurrence()] * 3,
                occurrence(species_key=LOGGERHEAD),
                occurrence(species_key=LOGGERHEAD, dataset_id="d2"),
            ]
        },
        [
            (NORTH, 2020, 1, GREEN, 3, 1, 2, 0.5),
            (NORTH, 2020, 1, LOGGERHEAD, 2, 2, 2, 1.0),
        ],
    ),
    streams.stream_quality_windows: (
        {
            "bronze_records": [
                raw_record(None, sst=20.0),
                raw_record(eventdate=None, fetched_at=make_timestamp(30)),
            ]
        },
        [
            (GREEN, make_timestamp(-30), 1, 1, 0, 0),
            (GREEN, make_timestamp(0), 2, 1, 1, 1),
            (GREEN, make_timestamp(30), 1, 0, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(run_ahead, tmp_path_factory):
    def prepare(query):
        data_dir = write_tables(
            tmp_path_factory.mktemp(query.__name__), **EXAMPLES[query][0]
        )
        return lambda session: query(session, data_dir).toArrow()

    return run_ahead(prepare)


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_worked_example(request, results, query):
    def naive(value):
        return (
            value.replace(tzinfo=None)
            if isinstance(value, datetime.datetime)
            else value
        )

    assert_same_rows(
        to_tuples(results[request.node].result()),
        [map(naive, row) for row in EXAMPLES[query][1]],
    )
