"""Tests that a store matches its replayed change log after random writes, retries and maintenance."""

import json
import math
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from nearframe import VectorStore
from tests.support import TINY_SIZES, calls, create_session_with_sizes, values

COLLECTION_NAMES = ["notes", "Notes"]
IDS = [f"id{n}" for n in range(70)]
# Covers default plans, multiple buckets with broadcast IDs, masked buckets, and shuffle-only plans.
SIZE_CONFIGS = [
    {},
    {"bucketRecords": 12},
    {**TINY_SIZES, "broadcastBytes": 400},
    TINY_SIZES,
]


class StoreWithChangeLog:
    """Test harness that pairs a store with a log of all submitted changes, in apply order."""

    def __init__(self, spark, folder, seed):
        self.draw = random.Random(seed)
        self.spark = create_session_with_sizes(
            spark, **SIZE_CONFIGS[seed % len(SIZE_CONFIGS)]
        )
        self.spark.conf.set("spark.sql.shuffle.partitions", 2)
        self.store = VectorStore(self.spark, str(folder), dimension=2)
        self.changes, self.loads, self.steps = [], [], []

    def play(self, turns):
        write_ops = [
            self.upsert,
            self.feed,
            self.feed,
            self.late_feed,
            self.delete,
            self.delete,
        ]
        self.upsert(120)
        self.check_index()
        for _ in range(turns):
            self.draw.choice([*write_ops, *write_ops, self.empty])()
            self.draw.choice(
                [self.retry, self.retry, self.tidy, self.tidy, self.seal]
            )()
            self.draw.choice([self.check_records, self.check_index, self.check_reads])()
        self.check_records()
        self.check_index()

    def upsert(self, count=8):
        self.send(
            "upsert_vectors", self.note(self.change("upsert") for _ in range(count))
        )

    def feed(self):
        self.send(
            "apply_changes", self.mixed_changes(), rewrite=self.draw.random() < 0.3
        )

    def late_feed(self):
        changes = self.mixed_changes()
        self.draw.shuffle(changes)
        load_name = self.send(
            "apply_changes", changes[:5], rewrite=self.draw.random() < 0.3
        )
        self.draw.choice([self.tidy, self.store.index])()
        self.send(
            "apply_changes", changes[4:], load_name, rewrite=self.draw.random() < 0.3
        )

    def delete(self):
        ops = self.draw.choices(["delete", "delete_where", "clear"], [20, 4, 1], k=4)
        requests = [
            {
                **change,
                "request_no": change["change_no"],
                "ids": change["id"] and [change["id"]],
            }
            for change in self.note(map(self.change, ops))
        ]
        self.send("delete", requests, rewrite=self.draw.random() < 0.4)

    def empty(self):
        (change,) = self.note([self.change("clear")])
        self.call(self.draw.choice(["clear", "drop"]), [change["collection_name"]])

    def retry(self):
        method, rows, load_name, options = self.draw.choice(self.loads)
        self.send(
            method,
            rows,
            load_name,
            **{option: self.draw.random() < 0.5 for option in options},
        )

    def tidy(self):
        method = self.draw.choice(
            ["compact", "compact", "release", "purge", "choose_filter_keys"]
        )
        choices = ["g", "h"] if method == "choose_filter_keys" else COLLECTION_NAMES
        self.call(method, self.draw.sample(choices, self.draw.randint(1, 2)))

    def seal(self):
        self.call("seal", self.draw.sample(COLLECTION_NAMES, self.draw.randint(1, 2)))

    def check_records(self):
        rows = self.store.reopen().records().orderBy("seq").collect()
        expected = [(*key, row["page_content"]) for key, row in self.replayed().items()]
        assert [
            (r.collection_name, r.id, r.page_content) for r in rows
        ] == expected, self.steps

    def check_index(self):
        self.steps.append("search")
        query = {"embedding": [0.3, 0.6], "k": len(IDS)}
        queries = [{**query, "collection_name": name} for name in COLLECTION_NAMES]
        queries = calls(self.spark, "vector_queries", *queries).drop("metadata_filter")
        hits_df = self.store.reopen().view(approximate=True).similarity_search(queries)
        hits = values(hits_df, "collection_name", "id", "page_content", "distance")
        live_records = sorted(self.replayed().items())
        expected_rows = [(*key, row["page_content"]) for key, row in live_records]
        assert [hit[:3] for hit in hits] == expected_rows, self.steps
        distances = [
            math.dist(row["embedding"], query["embedding"]) for _, row in live_records
        ]
        assert [hit[3] for hit in hits] == pytest.approx(
            distances, abs=1e-6
        ), self.steps

    def check_reads(self):
        store = self.store.reopen()
        name = self.draw.choice(COLLECTION_NAMES)
        ids = self.draw.sample(IDS, 25)
        live_records = {
            id_: row
            for (collection, id_), row in self.replayed().items()
            if collection == name
        }
        lookups_df = calls(
            self.spark, "id_lookups", {"collection_name": name, "ids": ids}
        )
        expected_rows = sorted(
            (id_, live_records[id_]["page_content"])
            for id_ in ids
            if id_ in live_records
        )
        assert (
            values(store.get_by_ids(lookups_df), "id", "page_content") == expected_rows
        ), self.steps
        query = {
            "collection_name": name,
            "k": len(IDS),
            "metadata_filter": self.some_filter(),
        }
        hits_df = store.view().filter_search(
            calls(self.spark, "vector_queries", query), columns=()
        )
        expected_ids = [
            id_
            for id_, row in live_records.items()
            if matches_filter(row, query["metadata_filter"])
        ]
        assert [
            id_ for _, id_ in values(hits_df, "rank", "id")
        ] == expected_ids, self.steps

    def replayed(self):
        live_records = {}
        for change in self.changes:
            name, filter_json = (
                change["collection_name"],
                change["metadata_filter"] or "{}",
            )
            matched_keys = [
                key
                for key, row in live_records.items()
                if key[0] == name and matches_filter(row, filter_json)
            ]
            for key in [(name, change["id"])] if change["id"] else matched_keys:
                live_records.pop(key, None)
            if change["op"] == "upsert":
                live_records[name, change["id"]] = change
        return live_records

    def change(self, op):
        change_no = len(self.changes)
        return {
            "change_no": change_no,
            "collection_name": self.draw.choices(COLLECTION_NAMES, [3, 1])[0],
            "op": op,
            "id": self.draw.choice(IDS) if op in ("upsert", "delete") else None,
            "page_content": f"version {change_no}",
            "embedding": [self.draw.random(), self.draw.random()],
            "metadata": json.dumps(
                {"g": self.draw.randrange(6), "h": self.draw.randrange(6)}
            ),
            "metadata_filter": self.some_filter() if op == "delete_where" else None,
        }

    def some_filter(self):
        keys = self.draw.choice([["g"], ["h"], ["g", "h"]])
        return json.dumps({key: self.draw.randrange(6) for key in keys})

    def mixed_changes(self):
        ops = self.draw.choices(
            ["upsert", "delete", "delete_where", "clear"], [60, 25, 8, 1], k=10
        )
        return self.note(map(self.change, ops))

    def note(self, changes):
        start_index = len(self.changes)
        for change in changes:
            self.changes.append(change)
        return self.changes[start_index:]

    def send(self, method, rows, name=None, **options):
        name = name or f"load {len(self.loads)}"
        self.loads.append((method, rows, name, options))
        table = "delete_requests" if method == "delete" else "record_changes"
        self.steps.append(f"{method}({name}, {options})")
        getattr(self.store, method)(
            calls(self.spark, table, *rows), load=name, **options
        )
        return name

    def call(self, method, names):
        self.steps.append(f"{method}({names})")
        getattr(self.store.reopen(), method)(names)


def matches_filter(row, filter_json):
    return json.loads(filter_json).items() <= json.loads(row["metadata"]).items()


def test_records_lookups_filters_and_index_match_replayed_change_log(spark, tmp_path):
    harnesses = [
        StoreWithChangeLog(spark, tmp_path / str(seed), seed)
        for seed in range(len(SIZE_CONFIGS))
    ]
    with ThreadPoolExecutor(len(harnesses)) as pool:
        list(pool.map(lambda harness: harness.play(turns=3), harnesses))
