"""Set-based change processing matches a sequential replay of the change feed."""

import random
from datetime import UTC, datetime

import pytest

from nearframe.functions.loads import with_import_seq, make_seq
from nearframe.operators.changes import (
    apply_changes,
    compact_changes,
    net_changes,
    validate_changes,
    build_version_history,
)
from nearframe.sources.tables import create_local_df
from tests import brute_force
from tests.support import RECORDS_SCHEMA, calls, values


@pytest.fixture(scope="module")
def history():
    """Generate stored records and a random change feed for 40 small collections."""
    rng = random.Random(3)

    def make_record(collection_name, index):
        return {
            "collection_name": collection_name,
            "id": f"id-{index}",
            "page_content": rng.choice("ab"),
            "embedding": rng.choice([[1.0], [1.0], [2.0], []]),
            "metadata": rng.choice(["{}", '{"g": 1}', '{"g": 2}', '{"g": 1, "h": 1}']),
        }

    def make_change(change_no):
        ops = (
            ["upsert"] * 8
            + ["delete"] * 3
            + ["delete_where"] * 3
            + ["clear", "drop", "touch"]
        )
        return make_record(rng.choice(collection_names), rng.randrange(5)) | {
            "change_no": change_no,
            "op": rng.choice(ops),
            "metadata_filter": rng.choice(
                ['{"g": 1}', '{"g": 2.0}', '{"h": 1}', "[]", None]
            ),
            "changed_at": datetime.fromtimestamp(rng.randrange(6), UTC),
        }

    collection_names = [f"c{n}" for n in range(40)]
    stored_records = [
        make_record(name, n) | {"seq": n} for name in collection_names for n in range(3)
    ]
    return stored_records, [make_change(change_no) for change_no in range(500)]


@pytest.fixture(scope="module")
def frames(spark, history):
    stored_records, feed = history
    raw_changes_df = calls(spark, "record_changes", *reversed(feed), *feed[::7])
    valid_changes_df = validate_changes(raw_changes_df, 1).accepted.withColumn(
        "seq", make_seq(1, "change_no")
    )
    return (
        with_import_seq(create_local_df(spark, stored_records, RECORDS_SCHEMA)),
        valid_changes_df,
    )


def versions(records_df):
    return values(records_df, "collection_name", "id", "seq.load", "seq.no")


def replayed(stored_records, feed):
    live_records = brute_force.replay(stored_records, feed, dimension=1)
    return sorted(
        (record["collection_name"], record["id"], *record["seq"])
        for record in live_records
    )


def test_apply_changes_matches_sequential_replay(history, frames):
    assert versions(apply_changes(*frames)) == replayed(*history)


def test_compacted_feed_merges_with_late_arriving_changes(history, frames):
    records_df, changes_df = frames
    compacted_df = compact_changes(changes_df.filter("change_no % 4 > 0"))
    late_condition = "change_no % 4 = 0"
    combined_df = compacted_df.unionByName(changes_df.filter(late_condition))
    assert versions(apply_changes(records_df, combined_df)) == replayed(*history)


def test_net_changes_produce_same_content_with_one_change_per_modified_key(frames):
    records_df, changes_df = frames
    columns = ["collection_name", "id", "page_content", "string(embedding)", "metadata"]
    before = values(records_df, *columns)
    after = values(apply_changes(*frames), *columns)
    net_changes_df = net_changes(records_df, changes_df)
    assert (
        values(apply_changes(records_df, net_changes_df, sweeps=False), *columns)
        == after
    )
    changed_keys = {row[:2] for row in set(before) ^ set(after)}
    assert values(net_changes_df, "collection_name", "id") == sorted(changed_keys)


def test_version_history_matches_replay_at_every_point_in_time(history, frames):
    stored_records, feed = history
    version_rows = build_version_history(*frames).collect()
    sorted_feed = sorted(feed, key=lambda change: change["changed_at"])
    for second in range(-1, 6):
        applied_changes = [
            change
            for change in sorted_feed
            if change["changed_at"].timestamp() <= second
        ]
        active_rows = [
            row
            for row in version_rows
            if row.valid_from <= second * 10**6 < row.valid_until
        ]
        actual = sorted(
            (row.collection_name, row.id, row.seq.load, row.seq.no)
            for row in active_rows
        )
        assert actual == replayed(stored_records, applied_changes)
