"""Synthetic input tables for the tests, with many edge cases and deliberately corrupted values."""

import math
import random

from shoalmark.schemas import RECORD_FIELDS
from tests.support import (
    GREEN,
    LOGGERHEAD,
    WEEKS,
    make_chunk_file,
    make_timestamp,
    page,
)

NAN, INF = math.nan, math.inf

TAXA = [
    (1, GREEN),
    (2, LOGGERHEAD),
    (3, "007"),
    (4, "ödd key=[50%]"),
    (5, GREEN),
    (6, "never_seen"),
    (7, ""),
]
SPECIES = [GREEN] * 5 + [LOGGERHEAD] * 3 + ["007", "ödd key=[50%]", "unlisted", ""]
NAMES = ["Chelonia mydas"] * 12 + [
    "Caretta caretta",
    "CHELONIA  MYDAS ",
    "Caretta caretta x Chelonia mydas",
    "Chelonia\u00a0mydas",
    "Dermochelys coriacea",
    ' a "quoted",\r\nname\\ ',
    "\U0001f422",
    "\uffee",
    "",
    None,
]
EDGE_CASE_IDS = [None, "", "ID1", "id1 "]
EDGE_CASE_DATES = [
    *(
        "2020-1-5",
        " 2020-01-05 ",
        "\t2020-01-05",
        "2020-01-05\n",
        "2020-02-30",
        "2020-02-29",
        "0000-01-01",
    ),
    *(
        "20-01-05",
        "12020-01-05",
        "+2020-01-05",
        "2020-001-05",
        "２０２０-01-05",
        "1899-12-31",
    ),
    *(
        "2020-01-05T23:30:00-05:00",
        "2020-1-5 10:30",
        "2020-01-05  10:30",
        "2020-01-05T1:30",
        "2020-02-31T10:30",
    ),
    *(
        "2020-01-05/2020-1-9",
        "2020-01-05/2020-01-04",
        "2020-01-05/2020-01-05",
        "2020-01-05/2020-02-30",
        "2020-01-05/",
    ),
    *(
        "2020-02",
        "2020-2",
        "2020-13",
        "2020-00",
        "2020",
        "0000",
        "0001",
        "2020-01-05T",
        "",
        "  ",
        "soon",
        None,
    ),
]
# Poles, the date line, basin boundaries and the origin.
CLUSTER_CENTRES = [
    (89.99, 0),
    (-90, 45),
    (0, 180),
    (0, -180),
    (30, -100),
    (0, -60),
    (-5, 20),
    (12, 147),
    (0, 0),
    (26, -79),
]
EDGE_CASE_NUMBERS = [None, None, NAN, INF, -INF, 0.0, -0.0]
JSON_NUMBERS = [
    "2.5",
    " 2.5 ",
    "1e1",
    "+3",
    ".5",
    "5.",
    "1d",
    "0x1p3",
    "NaN",
    "1e999",
    "3,5",
    "",
]
JSON_NUMBERS += [True, [1], {"a": 1}, 7]
INVALID_JSON_ARRAYS = [
    "",
    "  ",
    "null",
    '{"id": "x"}',
    '[{"id": "x"}',
    '[{"id": "x"}] junk',
    "[{'id': 'x'}]",
    "[][]",
]
NON_OBJECTS = [None, 3, "text", '{"id": "quoted"}', [{"id": "nested"}], True, ""]


def _random_coordinates(rng: random.Random) -> tuple:
    latitude, longitude = rng.choice(CLUSTER_CENTRES)
    stddev = rng.choice([0, 0.004, 0.02, 0.3, 3, 20])
    latitude = max(-90.0, min(90.0, round(latitude + rng.gauss(0, stddev), 4)))
    if stddev:
        longitude = round((longitude + rng.gauss(0, stddev) + 180) % 360 - 180, 4)
    if rng.random() < 0.03:
        return rng.choice([*EDGE_CASE_NUMBERS, 90.5]), float(longitude)
    if rng.random() < 0.03:
        return latitude, rng.choice([*EDGE_CASE_NUMBERS, -180.5])
    if rng.random() < 0.02:
        return rng.choice(
            [
                (float(longitude), latitude),
                (latitude, 0.0 - longitude),
                (latitude, longitude % 360.0),
            ]
        )
    return latitude, float(longitude)


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_DATES)
    return (
        "2020-01-05"
        if rng.random() < 0.3
        else f"{rng.randint(2017, 2025)}-{rng.randint(1, 12):02d}-15"
    )


def _record(rng: random.Random, n_ids: int) -> dict:
    def random_measurement(low: float, high: float) -> float | None:
        if rng.random() < 0.25:
            return rng.choice([*EDGE_CASE_NUMBERS, 50 * high])
        return round(rng.uniform(low, high), 1)

    latitude, longitude = _random_coordinates(rng)
    return {
        "occurrence_id": (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.04
            else f"id{rng.randrange(n_ids)}"
        ),
        "scientific_name": rng.choice(NAMES),
        "species": rng.choice(["Chelonia mydas", None]),
        "latitude": latitude,
        "longitude": longitude,
        "event_date": _random_date(rng),
        "depth": random_measurement(-2, 60),
        "life_stage": rng.choice(
            ["adult", "Adult", "juvenile", " hatchling", "Unknown", "", "幼体", None]
        ),
        "basis_of_record": rng.choice(
            ["HumanObservation", "humanobservation", "PreservedSpecimen ", None]
        ),
        "sea_surface_temp": random_measurement(20, 24),
        "sea_surface_salinity": random_measurement(33, 37),
        "dataset_id": rng.choice(
            ["d1"] * 6 + ["d2", "d2", "D3", "", None, f"small{rng.randrange(20)}"]
        ),
        "species_key": rng.choice(SPECIES),
    }


def _mutate_record(rng: random.Random, record: dict) -> dict:
    field = rng.choice(list(record))
    return {**record, field: _record(rng, 50)[field]}


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    duplicates = rng.sample(records, len(records) // 5)
    return (
        records
        + duplicates[::2]
        + [_mutate_record(rng, record) for record in duplicates]
    )


def _random_snapshots(rng: random.Random) -> list[dict]:
    current, raw = [_record(rng, 400) for _ in range(200)], []
    for week, day in enumerate(WEEKS[:5]):
        current = [
            _mutate_record(rng, record) if rng.random() < 0.2 else record
            for record in current
        ]
        for record in _with_duplicates(rng, rng.sample(current, 160)):
            if (record["species_key"], week) in {
                (LOGGERHEAD, 1),
                ("007", 0),
                ("007", 4),
            }:
                continue
            row = {field.raw_column: record[field.column] for field in RECORD_FIELDS}
            if (record["species_key"], week) in {
                (LOGGERHEAD, 3),
                ("unlisted", 4),
                ("unlisted", 0),
            }:
                row["id"] = None
            fetched_at = make_timestamp(
                week * 10_080 + rng.choice([0, 29.999, 30, 60, 75, 15_000])
            )
            raw.append(
                {
                    **row,
                    "species_key": record["species_key"],
                    "ingest_date": day,
                    "fetched_at": fetched_at,
                }
            )
    return raw


def _random_json_record(rng: random.Random) -> dict:
    record, result = _record(rng, 1500), {}
    for field in RECORD_FIELDS:
        value = record[field.column]
        if isinstance(value, float):
            value = value + 0.0 if math.isfinite(value) else rng.choice(JSON_NUMBERS)
        elif rng.random() < 0.03:
            value = rng.choice([2019, 1.5, False, [1, "b"], {"k": None}])
        if value is not None or rng.random() < 0.5:
            result[field.json_name] = value
    extras = [
        {},
        {},
        {"ID": "upper"},
        {"tag": {"id": "inner", "depth": 1}},
        {"tag": "{lost}"},
        {"a.b": [], "": None},
    ]
    return {**result, **rng.choice(extras)} if rng.random() < 0.98 else {}


def _random_files(rng: random.Random) -> list[dict]:
    files = []
    for i in range(120):
        day = rng.choice(
            ["2026/03/01", "2026/03/08", "2026/03/15"] * 4
            + ["2026/04/31", "2026/4/1", "2026/04/01/x"]
        )
        name = rng.choice(
            ["raw_page_{}.json"] * 8
            + ["_{}.json", ".{}.json", "a b{}.json", "{}.json.tmp", "{}.JSON"]
        )
        content = [_random_json_record(rng) for _ in range(rng.randrange(12))]
        if rng.random() < 0.2:
            content = rng.choice(
                [rng.choice(INVALID_JSON_ARRAYS), [*content, rng.choice(NON_OBJECTS)]]
            )
        files.append(
            make_chunk_file(f"{rng.choice(SPECIES)}/{day}/{name.format(i)}", content)
        )
    return [
        *files,
        make_chunk_file("007/2026/03/22/blank.json", ""),
        make_chunk_file("../2026/03/01/outside.json", "[]"),
    ]


def _random_page_element(rng: random.Random):
    return _random_json_record(rng) if rng.random() < 0.97 else rng.choice(NON_OBJECTS)


def _random_pages(rng: random.Random) -> list[dict]:
    bad_responses = [{"http_status": status} for status in (500, None)] + [
        {"response_body": body}
        for body in (
            None,
            "",
            "[]",
            "null",
            "{}",
            '{"results": null}',
            '{"results": {}}',
            '{"results": [',
            "{} {}",
        )
    ]
    pages = []
    for i in range(60):
        taxon_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99])
        fetch = {"fetch_id": i // 2, "taxon_id": taxon_id, "run_date": WEEKS[i % 2]}
        page_size = rng.choice([1, 5, 10, 25])
        for offset in range(0, page_size * rng.randint(1, 6), page_size):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                n_results = rng.choice(
                    [page_size] * 12 + [page_size + 1, page_size - 1, 0]
                )
                results = [_random_page_element(rng) for _ in range(n_results)]
                overrides = rng.choice(bad_responses) if rng.random() < 0.12 else {}
                request = {
                    "page_size": page_size,
                    "requested_at": make_timestamp(rng.randrange(3)),
                }
                pages.append(
                    page(len(pages), offset, results, **fetch, **request, **overrides)
                )
    return pages


def _random_rules(rng: random.Random) -> list[dict]:
    def random_bound(candidates: list[float]) -> float | None:
        return (
            rng.choice([None, NAN, INF, -INF])
            if rng.random() < 0.2
            else float(rng.choice(candidates))
        )

    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["one", "two", ""]),
            "rule_order": rng.randrange(4),
            "basin_name": rng.choice(["East", "West", "Deep", "Other"]),
            **{
                name: random_bound([-400, -180, -100, -60, 0, 20, 147.5, 180, 1e300])
                for name in ("min_lon", "max_lon")
            },
            "min_lat": random_bound([-100, -90, -5, 0, 30]),
            "max_lat": random_bound([-5, 0, 26, 90, 100]),
        }
        for rule_id in rng.sample(range(100), 30)
    ]


def _random_outlines(rng: random.Random) -> list[dict]:
    def random_ring(n_vertices: int) -> list:
        (latitude, longitude), extent = rng.choice(CLUSTER_CENTRES), rng.choice(
            [0.5, 5, 40]
        )
        return [
            {
                "lon": longitude + rng.uniform(-extent, extent),
                "lat": latitude + rng.uniform(-extent, extent),
            }
            for _ in range(n_vertices)
        ]

    rings = [random_ring(rng.choice([3, 5, 12, 300])) for _ in range(20)]
    rings += [[], random_ring(2)]
    rings += [
        [*random_ring(5), vertex]
        for vertex in (None, {"lon": NAN, "lat": 0.0}, {"lon": 0.0, "lat": None})
    ]
    rings.append([{"lon": lon, "lat": 26.123456} for lon in (-90.0, -80.0, -70.0)])
    return [
        {"outline_id": n, "basin_name": f"Sea {n % 7}", "corners": vertices}
        for n, vertices in enumerate(rings)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "taxa": [
            {"taxon_id": taxon_id, "species_key": species} for taxon_id, species in TAXA
        ],
        "occurrences": _with_duplicates(
            rng, [_record(rng, 20_000) for _ in range(3000)]
        ),
        "bronze_records": _random_snapshots(rng),
        "bronze_files": _random_files(rng),
        "api_pages": _random_pages(rng),
        "basin_rules": _random_rules(rng),
        "basin_outlines": _random_outlines(rng),
    }
