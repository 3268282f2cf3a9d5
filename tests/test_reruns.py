"""Tests that every batch and streaming job is idempotent when rerun against the same lake."""

import pytest

from shoalmark.cli import get_named_queries, writes_to_lake
from tests.support import assert_same_table

# These columns describe what a run changed, so they are expected to differ on a no-op rerun.
MERGE_OUTCOME_COLUMNS = ("merge_action", "previous_count")


@pytest.fixture(scope="module")
def results(run_ahead, sample_dir, tmp_path_factory):
    def prepare(query):
        lake_dir = str(tmp_path_factory.mktemp(query.__name__))
        return lambda session: [
            query(session, sample_dir, lake_dir=lake_dir)
            .drop(*MERGE_OUTCOME_COLUMNS)
            .toArrow()
            for _ in range(2)
        ]

    return run_ahead(prepare)


@pytest.mark.parametrize(
    "query",
    list(filter(writes_to_lake, get_named_queries().values())),
    ids=lambda job: job.__name__,
)
def test_rerun_is_idempotent(request, results, query):
    first, second = results[request.node].result()
    assert len(first) > 0
    assert_same_table(second, first)
