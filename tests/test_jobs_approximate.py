"""Validate jobs with approximate or non-unique results against a brute-force reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from nearframe.models import WordVectors
from nearframe.plans import (
    evaluating,
    evaluating_sql,
    indexing,
    retrieving,
    retrieving_sql,
    streams,
)
from nearframe.plans.workspace import Workspace
from tests import brute_force
from tests.support import assert_same_rows, parametrize_jobs, group_rows

MIN_RECALL = 0.9


def option(query, name, default):
    value = query[name]
    return default if value is None or not math.isfinite(value) else value


def grade(hits, ranking, k, rank="rank", found="id"):
    """Validate one query's hits and flag those within the exact top-k distance."""
    ground_truth = {
        record["id"]: (distance, record["seq"]) for distance, record in ranking
    }
    expected_count = max(0, min(k, len(ranking)))
    assert [hit[rank] for hit in hits] == list(range(1, expected_count + 1))
    sort_keys = [ground_truth[hit[found]] for hit in hits]
    assert sort_keys == sorted(set(sort_keys))
    assert [hit["distance"] for hit in hits] == [distance for distance, _ in sort_keys]
    return [hit["distance"] <= ranking[expected_count - 1][0] for hit in hits]


def grade_queries(run, get_ranking):
    """Apply ``grade`` to every vector query and return (query, top-k flags) pairs."""
    hits = group_rows(run.rows, "query_id", by="rank")
    graded_queries = [
        (
            query,
            grade(
                hits.pop(query["query_id"], []),
                get_ranking(query),
                option(query, "k", 4),
            ),
        )
        for query in run.table("vector_queries")
    ]
    assert not hits
    return graded_queries


def recall(graded_queries):
    return np.mean([in_top_k for _, flags in graded_queries for in_top_k in flags])


def get_valid_records(run):
    records = [
        record for record in run.records() if brute_force.is_valid(record["embedding"])
    ]
    return group_rows(records, "collection_name")


def to_matrix(rows, column="embedding"):
    return np.array([row[column] for row in rows])


def squared_distances(points, centers):
    return np.square(points[:, None] - centers).sum(axis=2)


def sample_evenly(points):
    return points[:: math.ceil(math.sqrt(len(points)))]


def compute_inertia(points, cells):
    groups = [points[cells == cell] for cell in set(cells)]
    return sum(np.square(group - group.mean(axis=0)).sum() for group in groups)


def metrics(run):
    return {
        row["collection_name"]: row["metric"] for row in run.table("vector_collections")
    }


@parametrize_jobs(indexing.train_index_cells)
def test_centroids_have_correct_stats_and_beat_evenly_sampled_baseline(run):
    trained = group_rows(run.rows, "collection_name", by="cell")
    error = 0
    baseline = 0
    assert trained.keys() == get_valid_records(run).keys()
    for name, records in get_valid_records(run).items():
        points, cells = to_matrix(records), trained[name]
        assert [cell["cell"] for cell in cells] == list(range(len(cells)))
        assert len(cells) <= math.ceil(math.sqrt(len(points)))
        sq_distances = squared_distances(points, to_matrix(cells, "centroid"))
        assignments = sq_distances.argmin(axis=1)
        errors = sq_distances.min(axis=1)
        assert list(to_matrix(cells, "records")) == list(
            np.bincount(assignments, minlength=len(cells))
        )
        cell_errors = np.bincount(assignments, errors, len(cells))
        assert to_matrix(cells, "squared_error") == pytest.approx(cell_errors)
        error += errors.sum()
        baseline += squared_distances(points, sample_evenly(points)).min(axis=1).sum()
    assert error <= 0.85 * baseline


@parametrize_jobs(indexing.build_ann_index)
def test_cells_have_low_inertia_and_colocate_duplicates(run):
    assignments = {(row["collection_name"], row["id"]): row["cell"] for row in run.rows}
    assert len(assignments) == len(run.rows)
    error = baseline = 0
    for name, records in get_valid_records(run).items():
        points = to_matrix(records)
        cells = np.array([assignments.pop((name, record["id"])) for record in records])
        assert set(cells) <= set(range(math.ceil(math.sqrt(len(points)))))
        vectors = list(map(tuple, points))
        assert len(set(zip(vectors, cells))) == len(set(vectors))
        error += compute_inertia(points, cells)
        baseline += compute_inertia(
            points, squared_distances(points, sample_evenly(points)).argmin(axis=1)
        )
    assert not assignments
    assert error <= baseline


@parametrize_jobs(indexing.ann_search)
def test_search_returns_k_hits_with_exact_distances_and_high_recall(run):
    records = run.records()
    graded_queries = grade_queries(
        run, lambda query: brute_force.rank_records(query, records)
    )
    assert recall(graded_queries) >= MIN_RECALL
    assert all(row["score"] == 1 - row["distance"] / math.sqrt(2) for row in run.rows)


@parametrize_jobs(indexing.ann_search_by_collection_metric)
def test_search_has_high_recall_under_every_metric(run):
    records = run.records()
    collection_metrics = metrics(run)

    def get_metric(query):
        return collection_metrics.get(query["collection_name"]) or "l2"

    def get_ranking(query):
        is_supported = get_metric(query) in ("l2", "ip", "cosine")
        return (
            brute_force.rank_records(query, records, get_metric(query))
            if is_supported
            else []
        )

    graded_queries = grade_queries(run, get_ranking)
    for name in ("l2", "ip", "cosine"):
        assert (
            recall([pair for pair in graded_queries if get_metric(pair[0]) == name])
            >= MIN_RECALL
        )


@parametrize_jobs(indexing.ann_search_filtered, indexing.ann_search_filtered_on_columns)
def test_filtered_search_returns_k_hits_that_match_filter(run):
    records = run.records()

    def get_ranking(query):
        metadata_filter = (
            "{}" if query["metadata_filter"] is None else query["metadata_filter"]
        )
        unfiltered = brute_force.rank_records(query, records)
        return [
            pair
            for pair in unfiltered
            if brute_force.matches(pair[1]["metadata"], metadata_filter)
        ]

    graded_queries = grade_queries(run, get_ranking)
    assert recall(graded_queries) >= MIN_RECALL
    assert (
        recall([pair for pair in graded_queries if pair[0]["metadata_filter"]])
        >= MIN_RECALL
    )


@parametrize_jobs(indexing.ann_search_after_changes)
def test_search_after_changes_returns_only_latest_versions(run):
    live_records = brute_force.replay(run.records(), run.table("record_changes"))
    graded_queries = grade_queries(
        run, lambda query: brute_force.rank_records(query, live_records)
    )
    assert recall(graded_queries) >= MIN_RECALL
    versions = {
        (r["collection_name"], r["id"]): r.get("change_no") for r in live_records
    }
    collection_by_query = {
        query["query_id"]: query["collection_name"] for query, _ in graded_queries
    }
    assert all(
        row["change_no"] == versions[collection_by_query[row["query_id"]], row["id"]]
        for row in run.rows
    )


@parametrize_jobs(indexing.index_health_after_changes)
def test_health_counts_live_and_added_vectors(run):
    before = get_valid_records(run)
    live_records = brute_force.replay(run.records(), run.table("record_changes"))
    after = group_rows(
        [r for r in live_records if brute_force.is_valid(r["embedding"])],
        "collection_name",
    )
    assert sorted(row["collection_name"] for row in run.rows) == sorted(after)
    for row in run.rows:
        old, new = before.get(row["collection_name"]), after[row["collection_name"]]
        assert (row["records"], row["trained_on"]) == (len(new), len(old or new))
        assert row["added"] == (
            sum("change_no" in record for record in new) if old else 0
        )
        assert row["outgrown"] == (len(new) > 4 * len(old or new))


@parametrize_jobs(indexing.index_health_after_changes)
def test_drift_is_error_ratio_of_added_to_existing_vectors(run, run_job, tables):
    centroids = group_rows(
        run_job(indexing.train_index_cells, tables).rows, "collection_name"
    )
    live_records = brute_force.replay(run.records(), run.table("record_changes"))
    after = group_rows(
        [r for r in live_records if brute_force.is_valid(r["embedding"])],
        "collection_name",
    )
    for row in run.rows:
        records, expected = after[row["collection_name"]], None
        is_added = np.array(["change_no" in record for record in records])
        if is_added.any() and not is_added.all():
            centers = to_matrix(centroids[row["collection_name"]], "centroid")
            errors = squared_distances(to_matrix(records), centers).min(axis=1)
            if errors[~is_added].any():
                expected = pytest.approx(
                    errors[is_added].mean() / errors[~is_added].mean()
                )
        assert row["drift"] == expected
    assert any(row["drift"] for row in run.rows)


@parametrize_jobs(indexing.retrain_outgrown_indexes)
def test_retrains_only_outgrown_collections_with_low_inertia(run, run_job, tables):
    initial_index = group_rows(
        run_job(indexing.build_ann_index, tables).rows, "collection_name", "id"
    )
    live_records = brute_force.replay(run.records(), run.table("record_changes"))
    live_records = [
        record for record in live_records if brute_force.is_valid(record["embedding"])
    ]
    actual = group_rows(run.rows, "collection_name", by="id")
    before = get_valid_records(run)
    error = baseline = 0
    for name, records in group_rows(live_records, "collection_name", by="id").items():
        rows = actual.pop(name)
        old_num_cells, new_num_cells = (
            math.ceil(math.sqrt(len(group)))
            for group in (before.get(name, []), records)
        )
        for row, record in zip(rows, records, strict=True):
            assert (row["id"], row["change_no"]) == (
                record["id"],
                record.get("change_no"),
            )
            old_cell = (
                None
                if "change_no" in record
                else initial_index[name, row["id"]][0]["cell"]
            )
            assert (row["retrained"], row["old_cell"]) == (
                new_num_cells > old_num_cells,
                old_cell,
            )
            assert 0 <= row["cell"] < max(old_num_cells, new_num_cells)
            assert new_num_cells > old_num_cells or old_cell in (None, row["cell"])
        if new_num_cells > old_num_cells:
            points = to_matrix(records)
            error += compute_inertia(points, to_matrix(rows, "cell"))
            baseline += (
                squared_distances(points, sample_evenly(points)).min(axis=1).sum()
            )
    assert not actual
    assert error <= 0.85 * baseline


@pytest.mark.parametrize("step", [1, -1])
def test_jobs_sharing_output_dir_are_order_independent(spark, run_job, tmp_path, step):
    jobs = [
        indexing.train_index_cells,
        indexing.build_ann_index,
        indexing.tune_search_breadth,
        indexing.ann_search_after_changes,
        indexing.index_health_after_changes,
        indexing.ann_search,
    ]
    for job in jobs[::step]:
        isolated_run = run_job(job, "sample")
        assert_same_rows(
            job(spark, str(isolated_run.data_dir), str(tmp_path)).toArrow(),
            isolated_run.result,
        )


def test_index_built_from_another_table_is_not_reused(spark, run_job):
    sample_run, odd_run = (
        run_job(indexing.build_ann_index, tables) for tables in ("sample", "odd")
    )
    members = (
        Workspace(spark, str(odd_run.data_dir), str(sample_run.out_dir))
        .index()
        .members()
    )
    assert sorted(row.id for row in members.collect()) == sorted(
        row["id"] for row in odd_run.rows
    )


@parametrize_jobs(indexing.ann_mmr)
def test_mmr_selection_is_exact_among_fetched_candidates(run):
    records = run.records()
    hits_by_query = group_rows(run.rows, "query_id", by="candidate_rank")
    top_k_flags = []
    for query in run.table("vector_queries"):
        k, hits = option(query, "k", 4), hits_by_query.get(query["query_id"], [])
        ranking = brute_force.rank_records(query, records) if k >= 1 else []
        top_k_flags += grade(
            hits, ranking, option(query, "fetch_k", 20), rank="candidate_rank"
        )
        vectors = {record["id"]: record["embedding"] for _, record in ranking}
        candidates = [vectors[hit["id"]] for hit in hits]
        lambda_mult = option(query, "lambda_mult", 0.5)
        selected = brute_force.select_mmr_indices(
            query["embedding"], candidates, k, lambda_mult
        )
        expected = [
            selected.index(n) + 1 if n in selected else None for n in range(len(hits))
        ]
        assert [hit["pick_rank"] for hit in hits] == expected
    assert np.mean(top_k_flags) >= MIN_RECALL


@parametrize_jobs(indexing.ann_retrieve_documents)
def test_indexed_retrieval_agrees_with_exact_retrieval(run):
    exact_hits = group_rows(
        run.sql(retrieving_sql.RETRIEVER_RESULTS).to_pylist(), "query_id", by="rank"
    )
    ann_hits = group_rows(run.rows, "query_id", by="rank")
    collection_metrics = metrics(run)
    agreements = []
    for query in run.table("text_queries"):
        actual, expected = ann_hits.get(query["query_id"], []), exact_hits.get(
            query["query_id"], []
        )
        metric = collection_metrics.get(query["collection_name"]) or "l2"
        if expected and expected[0]["search_type"] == "filter":
            assert actual == expected
        else:
            assert len(actual) == (
                len(expected) if metric in ("l2", "ip", "cosine") else 0
            )
            agreements += [a == b for a, b in zip(actual, expected) if metric == "l2"]
    assert np.mean(agreements) >= MIN_RECALL


@parametrize_jobs(indexing.ann_retrieve_documents)
def test_indexed_retrieval_has_high_recall_under_every_metric(spark, run):
    workspace = Workspace(spark, str(run.data_dir))
    view = workspace.view(
        model=workspace.model, settings=workspace.table("vector_collections")
    )
    exact_hits = (
        retrieving.answer_logged_calls(workspace, view)
        .filter("search_type != 'filter'")
        .collect()
    )
    ann_hits = {(row["query_id"], row["id"]) for row in run.rows}
    collection_metrics = metrics(run)
    query_metrics = {
        q["query_id"]: collection_metrics.get(q["collection_name"])
        for q in run.table("text_queries")
    }
    for name in ("ip", "cosine"):
        agreements = [
            (h.query_id, h.id) in ann_hits
            for h in exact_hits
            if query_metrics[h.query_id] == name
        ]
        assert agreements and np.mean(agreements) >= MIN_RECALL


@parametrize_jobs(indexing.ann_neighbor_graph)
def test_neighbor_graph_has_high_recall_and_no_self_loops(run):
    edges = group_rows(run.rows, "collection_name", "id", by="rank")
    top_k_flags = []
    for name, records in get_valid_records(run).items():
        for record in records:
            ranking = brute_force.rank_records(
                record, [r for r in records if r is not record]
            )
            top_k_flags += grade(
                edges.pop((name, record["id"]), []), ranking, 10, found="neighbor_id"
            )
    assert not edges
    assert np.mean(top_k_flags) >= MIN_RECALL


@parametrize_jobs(indexing.ann_recall_by_breadth)
def test_reported_recall_is_correct_and_increases_with_ef_search(run):
    records = run.records()
    trials = group_rows(run.rows, "query_id", by="ef_search")
    for query in run.table("vector_queries"):
        ranking, query_trials = brute_force.rank_records(query, records), trials.get(
            query["query_id"], []
        )
        assert [trial["ef_search"] for trial in query_trials] == (
            [10, 40, 160] if ranking else []
        )
        for trial in query_trials:
            expected_count, radius = len(ranking[:10]), ranking[:10][-1][0]
            hits = [pair for pair in ranking if pair[1]["id"] in trial["found_ids"]]
            assert trial["found_ids"] == [record["id"] for _, record in hits]
            assert (trial["wanted"], len(hits), trial["exact_radius"]) == (
                expected_count,
                expected_count,
                radius,
            )
            assert (
                trial["recall"]
                == sum(distance <= radius for distance, _ in hits) / expected_count
            )
    trials_by_ef_search = group_rows(run.rows, "ef_search", by="ef_search").values()
    mean_recalls = [to_matrix(rows, "recall").mean() for rows in trials_by_ef_search]
    assert mean_recalls == sorted(mean_recalls)
    assert mean_recalls[-1] >= 0.95
    assert {row["ef_search"] for row in run.written("recall_per_collection")} == {
        10,
        40,
        160,
    }


@parametrize_jobs(indexing.tune_search_breadth)
def test_tuning_selects_cheapest_trial_meeting_target_recall(run):
    trials = group_rows(run.written("trials"), "collection_name")
    assert {row["collection_name"] for row in run.rows if row["tuned"]} == trials.keys()
    assert {row["collection_name"] for row in run.rows} >= metrics(run).keys()
    for row in run.rows:
        if row["tuned"]:
            passing_trials = [
                trial
                for trial in trials[row["collection_name"]]
                if trial["recall"] >= 0.95
            ]
            assert row["recall"] >= 0.95
            assert row["vectors_compared"] == min(
                trial["vectors_compared"] for trial in passing_trials
            )
            assert {trial["cell_density"] for trial in passing_trials} == {0.5, 1, 2}
        else:
            assert row["ef_search"] == option(row, "previous_ef_search", 10)


@parametrize_jobs(evaluating.calibrate_relevance_score)
def test_calibration_minimizes_loss(run):
    examples = group_rows(
        run.sql(evaluating_sql.CALIBRATION_EXAMPLES).to_pylist(), "collection_name"
    )
    assert sorted(row["collection_name"] for row in run.rows) == sorted(examples)
    for row in run.rows:
        collection_examples = examples[row["collection_name"]]
        labels = to_matrix(collection_examples, "positive")
        features = np.column_stack(
            [np.ones(len(collection_examples)), to_matrix(collection_examples, "score")]
        )
        weights = np.array([row["intercept"], row["slope"]])
        logits = features @ weights
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + weights @ weights / 2
        gradient = (np.exp(-np.logaddexp(0, -logits)) - labels) @ features + weights
        assert (row["examples"], row["positives"]) == (
            len(collection_examples),
            labels.sum(),
        )
        assert row["loss"] == pytest.approx(loss)
        assert np.linalg.norm(gradient) < 1e-3


def collect_live_results(run):
    """Yield each query's hits, its exact ranking of the records ingested so far, and its ``k``."""
    tokens = run.table("token_vectors")
    model = WordVectors([row["token"] for row in tokens], to_matrix(tokens, "weights"))
    live_records = {
        (r["collection_name"], r["id"]): {**r, "seq": (0, r["seq"])}
        for r in run.records()
    }
    hits_by_query = group_rows(run.rows, "query_id", by="rank")
    query_counts = Counter()

    def upsert_document(document):
        name = document["collection_name"]
        metadata = document["metadata"]
        has_invalid_metadata = (
            metadata is not None and brute_force.parse_json_object(metadata) is None
        )
        if document["page_content"] is None or has_invalid_metadata:
            return
        ids = (document[column] for column in ("caller_id", "id", "doc_no"))
        key = (
            "DefaultCollection" if name is None else name,
            next(i for i in ids if i is not None),
        )
        vector = model.embed_query(document["page_content"]).tolist()
        record = {
            "collection_name": key[0],
            "seq": (1, document["doc_no"]),
            "embedding": vector,
        }
        if key not in live_records or live_records[key]["seq"] < record["seq"]:
            live_records[key] = {**document, **record}

    def get_ranking(query):
        if query["query_text"] is None:
            return []
        embedded_query = {
            **query,
            "embedding": model.embed_query(query["query_text"]).tolist(),
        }
        return brute_force.rank_records(embedded_query, live_records.values())

    batches = group_rows(run.written("stream/received"), "batch", by="batch")
    assert len(batches) > 1
    for rows in batches.values():
        for document in filter(None, (row["document"] for row in rows)):
            upsert_document(document)
        for query in filter(None, (row["query"] for row in rows)):
            query_counts[query["query_id"]] += 1
            yield hits_by_query.get(query["query_id"], []), get_ranking(query), max(
                0, option(query, "k", 4)
            )
    assert query_counts == Counter(
        query["query_id"] for query in run.table("text_queries")
    )
    assert any(row["doc_no"] is not None for row in run.rows)


@parametrize_jobs(streams.stream_search_live_collection)
def test_streaming_search_is_exact_over_documents_ingested_so_far(run):
    for hits, ranking, k in collect_live_results(run):
        expected = [
            (record.get("doc_no"), record["page_content"]) for _, record in ranking[:k]
        ]
        assert [(hit["doc_no"], hit["page_content"]) for hit in hits] == expected


@parametrize_jobs(streams.stream_ann_search_live_collection)
def test_streaming_ann_search_returns_k_live_records_with_high_recall(run):
    top_k_flags = []
    for hits, ranking, k in collect_live_results(run):
        ground_truth = [
            (record.get("doc_no"), record["page_content"]) for _, record in ranking
        ]
        actual = Counter((hit["doc_no"], hit["page_content"]) for hit in hits)
        assert [hit["rank"] for hit in hits] == list(
            range(1, len(ground_truth[:k]) + 1)
        )
        assert actual <= Counter(ground_truth)
        top_k_flags += (version in ground_truth[:k] for version in actual.elements())
    assert np.mean(top_k_flags) >= MIN_RECALL


@parametrize_jobs(indexing.indexed_retriever_with_adds)
def test_indexed_retriever_finds_documents_added_in_same_week(run):
    tokens = run.table("token_vectors")
    model = WordVectors([row["token"] for row in tokens], to_matrix(tokens, "weights"))
    live_records = {
        (r["collection_name"], r["id"]): {**r, "doc_no": None} for r in run.records()
    }
    hits_by_query = group_rows(run.rows, "query_id", by="rank")
    rows_by_week = defaultdict(list)
    for row in run.table("incoming_documents") + run.table("text_queries"):
        rows_by_week[(row.get("sent_at") or row["asked_at"]).isocalendar()[:2]].append(
            row
        )
    top_k_flags = defaultdict(list)
    new_docs_found = []
    collection_metrics = metrics(run)

    def upsert_document(document, week):
        name = document["collection_name"]
        metadata = document["metadata"]
        has_invalid_metadata = (
            metadata is not None and brute_force.parse_json_object(metadata) is None
        )
        if document["page_content"] is not None and not has_invalid_metadata:
            name = "DefaultCollection" if name is None else name
            given_id = document["id" if document["caller_id"] is None else "caller_id"]
            live_records[name, document["doc_no"] if given_id is None else given_id] = {
                **{
                    "collection_name": name,
                    "id": given_id,
                    "doc_no": document["doc_no"],
                    "seq": 0,
                },
                **{
                    "embedding": model.embed_query(document["page_content"]).tolist(),
                    "week": week,
                },
            }

    def check_query(query, week):
        hits, metric = hits_by_query.pop(query["query_id"], []), collection_metrics.get(
            query["collection_name"]
        )
        metric, ranking = metric or "l2", []
        if query["query_text"] is not None and metric in ("l2", "ip", "cosine"):
            embedded_query = {
                **query,
                "embedding": model.embed_query(query["query_text"]).tolist(),
            }
            ranking = brute_force.rank_records(
                embedded_query, live_records.values(), metric
            )
        top_k = ranking[: max(0, option(query, "k", 4))]
        ground_truth = {
            (record["id"], record["doc_no"]): distance for distance, record in ranking
        }
        actual = {
            (h["id"], h["doc_no"]): h["metric_value"] * (-1) ** (metric != "l2")
            for h in hits
        }
        assert [(h["rank"], h["metric"]) for h in hits] == list(
            enumerate([metric] * len(top_k), 1)
        )
        assert len(actual) == len(hits) and actual.items() <= ground_truth.items()
        assert list(actual.values()) == sorted(actual.values())
        top_k_flags[metric] += (
            distance <= top_k[-1][0] for distance in actual.values()
        )
        new_docs = (
            r
            for distance, r in top_k
            if r.get("week") == week and distance < top_k[-1][0]
        )
        new_docs_found.extend(
            (record["id"], record["doc_no"]) in actual for record in new_docs
        )

    for week, rows in sorted(rows_by_week.items()):
        for row in rows:
            (upsert_document if "doc_no" in row else check_query)(row, week)
    assert not hits_by_query
    assert (
        min(map(np.mean, [*filter(None, top_k_flags.values()), new_docs_found]))
        >= MIN_RECALL
    )
