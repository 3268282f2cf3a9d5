"""Labels derived from a record: its ocean basin, common name and life stage."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, trim, when

from shoalmark.functions.columns import ColumnOrName
from shoalmark.functions.geo import is_in_bounding_box

OTHER = "Other"
UNKNOWN_STAGE = "Unknown"


class BasinBox(NamedTuple):
    """A named bounding box with inclusive bounds, in degrees."""

    name: str
    min_lon: float
    max_lon: float
    min_lat: float = -90
    max_lat: float = 90


# Default basins, west to east. These are longitude bands, not true geographic boundaries.
BASINS = (
    BasinBox("North Pacific", -180, -100),
    BasinBox("North Atlantic", -100, -60, min_lat=0),
    BasinBox("South Atlantic", -100, 20),
    BasinBox("Indian Ocean", 20, 147),
    BasinBox("South Pacific", 147, 180),
)

# Maps each common name to the substring to match in the lowercased scientific name.
COMMON_NAMES = {
    "Leatherback": "dermochelys coriacea",
    "Green Turtle": "chelonia mydas",
    "Loggerhead": "caretta caretta",
    "Hawksbill": "eretmochelys imbricata",
}


def _first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    return coalesce(*(when(condition, label) for condition, label in cases), lit(OTHER))


def ocean_basin(boxes: Sequence[BasinBox] = BASINS) -> Column:
    """Return the name of the first bounding box containing a row's coordinates, or ``Other``."""
    return _first_match((is_in_bounding_box(*bounds), name) for name, *bounds in boxes)


def common_name(
    name: ColumnOrName = "scientific_name", patterns: Mapping[str, str] = COMMON_NAMES
) -> Column:
    """Return the first common name whose pattern occurs in the scientific name, or ``Other``."""
    lowercase_name = lower(name)
    return _first_match(
        (lowercase_name.contains(pattern), label) for label, pattern in patterns.items()
    )


def life_stage_label(life_stage: ColumnOrName = "life_stage") -> Column:
    """Return the life stage unchanged, or ``Unknown`` if it is null."""
    return coalesce(life_stage, lit(UNKNOWN_STAGE))


def normalized_name(name: ColumnOrName = "scientific_name") -> Column:
    """Lowercase a name, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(name), r"[ \t\r\n\u00a0]+", " "))
