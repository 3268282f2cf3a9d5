"""Tests that the alert ledger matches a plain Python diff of flagged months between consecutive runs."""

import random

from shoalmark.jobs import alerts
from shoalmark.operators.cleaning import standardize_columns
from tests.naive_stl import ScoredSeries
from tests.support import WEEKS, raw_record, rows, table

MONTHS = [(year, month) for year in range(2015, 2023) for month in range(1, 13)]
BASELINE_COUNTS = dict(
    zip(MONTHS, random.Random(0).choices(range(24, 28), k=len(MONTHS)))
)
# Monthly counts per weekly snapshot: a spike, a larger spike, a dip in that month, the month missing, too few months.
COUNTS = [
    {**BASELINE_COUNTS, (2019, 6): 60},
    {**BASELINE_COUNTS, (2019, 6): 61},
    {**BASELINE_COUNTS, (2019, 6): 1},
    {**BASELINE_COUNTS, (2019, 6): 0},
    dict(list(BASELINE_COUNTS.items())[:20]),
]


def snapshots(spark, weeks):
    records = [
        raw_record(f"{year}-{month}-{i}", week, eventdate=f"{year}-{month}-1")
        for week in weeks
        for (year, month), count in COUNTS[week].items()
        for i in range(count)
    ]
    return standardize_columns(table(spark, "bronze_records", records))


def flagged(counts: dict) -> dict:
    months = [(*month, count) for month, count in counts.items() if count]
    directions = ScoredSeries(months).sides(2) if len(months) >= 24 else []
    return {
        month[:2]: "high" if direction > 0 else "low"
        for month, direction in zip(months, directions)
        if direction
    }


def test_ledger_records_each_change_once_regardless_of_snapshot_order(spark, lake):
    expected, previous = [], {}
    for snapshot_date, counts in zip(WEEKS, COUNTS):
        current = flagged(counts)
        for month in sorted(
            month
            for month in {*current, *previous}
            if current.get(month) != previous.get(month)
        ):
            change = (
                "raised"
                if month not in previous
                else "reversed" if month in current else "withdrawn"
            )
            expected.append(
                (
                    snapshot_date,
                    *month,
                    change,
                    current.get(month) or previous[month],
                    counts.get(month, 0),
                )
            )
        previous = current
    assert [(row[0], *row[3:]) for row in expected if row[1:3] == (2019, 6)] == [
        (WEEKS[0], "raised", "high", 60),
        (WEEKS[2], "reversed", "low", 1),
        (WEEKS[3], "withdrawn", "low", 0),
    ]

    for weeks in ([0, 1, 3], range(5), range(5)):
        ledger_df = alerts.record_alert_changes(lake, snapshots(spark, weeks))
    assert rows(ledger_df.drop("ocean_basin", "scientific_name")) == expected
    assert alerts.get_active_alerts(ledger_df).isEmpty()
