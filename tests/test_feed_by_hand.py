"""Tests for feed reports against hand-computed results for a small synthetic update log.

Cluster A gains documents a and b, splits into clusters B and C, and is revived two days later
with documents a, b and c.
"""

from datetime import date, datetime, timedelta, timezone

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import write_rows
from topictide.analytics.emissions import deduplicate_emissions, find_run_starts
from topictide.plans import feed
from topictide.sources.tables import read_table

TWO_DAYS_IN_MINUTES = 48 * 60
# Each event is (step, minute offset, cluster ID, update count, member UUIDs).
UPDATE_EVENTS = [
    (1, 0, "A", 1, "a"),
    (2, 30, "A", 2, "ab"),
    (2, 30, "A", 2, "ab"),
    (3, 40, "B", 1, "a"),
    (3, 40, "C", 1, "bc"),
    (4, 71, "C", 2, "bcd"),
    (5, TWO_DAYS_IN_MINUTES, "A", 3, "abc"),
    (5, TWO_DAYS_IN_MINUTES, "D", 1, "d"),
]


def at(minute):
    return datetime(2024, 1, 8, tzinfo=timezone.utc) + timedelta(minutes=minute)


def write_log(folder, events):
    rows = [
        {"cluster_id": cluster_id, "feed": "f", "step": step, "emitted_at": at(minute)}
        | {
            "updates": updates,
            "documents": [{"uuid": uuid, "text": ""} for uuid in members],
        }
        for step, minute, cluster_id, updates, members in events
    ]
    write_rows(f"{folder}/update_log.parquet", "update_log", rows)
    return str(folder)


EXPECTED = {
    feed.cluster_revivals: (
        "cluster_id step previous_step retired_step n_interim_ids",
        [("A", 5, 2, 3, 2)],
    ),
    feed.cluster_lifecycle: (
        "cluster_id born_step last_step n_emissions last_size n_current retired_step status",
        [
            ("A", 1, 5, 3, 3, 3, None, "live"),
            ("B", 3, 3, 1, 1, 0, 5, "retired"),
            ("C", 3, 4, 2, 3, 0, 5, "retired"),
            ("D", 5, 5, 1, 1, 1, None, "live"),
        ],
    ),
    feed.rebuild_registry: (
        "cluster_id place stored_step updates members",
        [
            ("B", 1, 3, 1, ["a"]),
            ("C", 2, 4, 2, ["b", "c", "d"]),
            ("A", 3, 5, 3, ["a", "b", "c"]),
            ("D", 4, 5, 1, ["d"]),
        ],
    ),
    feed.daily_cluster_census: (
        "day n_documents n_clusters n_singletons largest",
        [(date(2024, 1, day), 4, 2, 1, 3) for day in (8, 9, 10)],
    ),
    feed.cluster_bursts: (
        "cluster_id started_at ended_at n_emissions last_step largest",
        [
            ("A", at(0), at(30), 2, 2, 2),
            ("A", at(TWO_DAYS_IN_MINUTES), at(TWO_DAYS_IN_MINUTES), 1, 5, 3),
            ("B", at(40), at(40), 1, 3, 1),
            ("C", at(40), at(40), 1, 3, 2),
            ("C", at(71), at(71), 1, 4, 3),
            ("D", at(TWO_DAYS_IN_MINUTES), at(TWO_DAYS_IN_MINUTES), 1, 5, 1),
        ],
    ),
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_hand_computed_rows(spark, tmp_path, query):
    column_names, rows = EXPECTED[query]
    expected = [{"feed": "f", **dict(zip(column_names.split(), row))} for row in rows]
    assert_same_rows(
        collect_rows(query(spark, write_log(tmp_path, UPDATE_EVENTS))), expected
    )


def test_repeated_document_assignments_collapse_to_one_row_per_run(spark, tmp_path):
    events = [
        (step, 0, "B" if 0 < step < 2000 else "A", 1, "a") for step in range(2001)
    ]
    folder = write_log(tmp_path, events)
    assert (
        find_run_starts(
            deduplicate_emissions(read_table(spark, folder, "update_log"))
        ).count()
        == 3
    )
    assert feed.cluster_revivals(spark, folder).collect() == [("A", 2000, "f", 0, 1, 1)]
