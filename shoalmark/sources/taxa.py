"""The list of species that the pipeline tracks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoalmark.schemas import TAXA_SCHEMA

# The species tracked by default, with their IDs in the World Register of Marine Species.
SEA_TURTLES = {
    "dermochelys_coriacea": 137209,
    "chelonia_mydas": 137206,
    "caretta_caretta": 137205,
    "eretmochelys_imbricata": 137772,
}

# Each species adds a partition and an entry in every commit, so the list must stay configuration-sized.
MAX_SPECIES = 100_000


def taxa_table(
    spark: SparkSession, taxon_ids: Mapping[str, int] = SEA_TURTLES
) -> DataFrame:
    """Build a taxa table from a mapping of species key to taxon ID."""
    return spark.createDataFrame(
        [(taxon_id, species) for species, taxon_id in taxon_ids.items()], TAXA_SCHEMA
    )


def species_keys(taxa: DataFrame) -> list[str]:
    """Return the sorted, distinct species keys of a taxa table."""
    rows = taxa.select("species_key").take(MAX_SPECIES + 1)
    if len(rows) > MAX_SPECIES:
        raise ValueError(f"A taxa table may list at most {MAX_SPECIES} taxa")
    return sorted({row.species_key for row in rows})
