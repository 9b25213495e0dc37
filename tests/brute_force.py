"""Brute-force reference implementations in plain Python, used as test oracles."""

import json
import math
from decimal import Decimal


def is_valid(vector, dimension=64):
    """Return whether the vector has the expected dimension and only finite values."""
    if vector is None or len(vector) != dimension:
        return False
    return all(value is not None and math.isfinite(value) for value in vector)


def dot(left, right):
    """Return the dot product, accumulated from left to right."""
    total = 0.0
    for x, y in zip(left, right):
        total += x * y
    return total


def cosine(left, right):
    """Return the cosine similarity, or 0 if either vector is zero."""
    norm_product = math.sqrt(dot(left, left)) * math.sqrt(dot(right, right))
    return dot(left, right) / norm_product if norm_product else 0.0


def distance(left, right, metric="l2"):
    """Return the Euclidean distance for ``l2``, otherwise the negated similarity."""
    if metric == "l2":
        diffs = [x - y for x, y in zip(left, right)]
        return math.sqrt(dot(diffs, diffs))
    return -(dot if metric == "ip" else cosine)(left, right)


def rank_records(query, records, metric="l2", dimension=64):
    """Return ``(distance, record)`` for valid records in the query's collection, nearest first."""
    if not is_valid(query["embedding"], dimension):
        return []
    pairs = [
        (distance(query["embedding"], record["embedding"], metric), record)
        for record in records
        if record["collection_name"] == query["collection_name"]
        and is_valid(record["embedding"], dimension)
    ]
    return sorted(pairs, key=lambda pair: (pair[0], pair[1]["seq"]))


def select_mmr_indices(query, candidates, k, lambda_mult):
    """Return the candidate indices chosen by maximal marginal relevance, in selection order."""
    selected = []

    def mmr_score(index):
        relevance = cosine(query, candidates[index])
        if not selected:
            return relevance
        redundancy = max(cosine(candidates[index], candidates[i]) for i in selected)
        return lambda_mult * relevance - (1 - lambda_mult) * redundancy

    while len(selected) < min(k, len(candidates)):
        scores = {
            index: mmr_score(index)
            for index in range(len(candidates))
            if index not in selected
        }
        best_score = max(scores.values())
        selected.append(
            min(index for index in scores if scores[index] >= best_score - 1e-9)
        )
    return selected


def parse_json_object(text):
    """Parse a strict JSON object into a dict, or return None for any other input.

    Values are tagged with their type so that Python equality matches JSON equality.
    """

    def reject_constant(constant):
        raise ValueError(constant)

    def tag_types(value):
        if isinstance(value, dict):
            return {name: tag_types(child) for name, child in value.items()}
        return (
            list(map(tag_types, value))
            if isinstance(value, list)
            else (type(value), value)
        )

    try:
        value = json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return tag_types(value) if isinstance(value, dict) else None


def matches(metadata, metadata_filter):
    """Return whether the filter is valid and the metadata contains all its key-value pairs."""
    filter_fields = parse_json_object(metadata_filter)
    fields = parse_json_object(metadata) or {}
    return filter_fields is not None and all(
        fields.get(name) == filter_fields[name] for name in filter_fields
    )


def replay(records, changes, dimension=64):
    """Apply the changes in order and return the resulting records.

    ``seq`` becomes ``(0, seq)`` for existing records and ``(1, change_no)`` for upserted ones.
    """
    records_by_key = {
        (r["collection_name"], r["id"]): {**r, "seq": (0, r["seq"])} for r in records
    }
    for change in changes:
        op = change["op"]
        key = (change["collection_name"], change.get("id"))
        if op == "upsert":
            has_required_fields = None not in (change["id"], change["page_content"])
            if has_required_fields and is_valid(change["embedding"], dimension):
                records_by_key[key] = {**change, "seq": (1, change["change_no"])}
        elif op == "delete":
            records_by_key.pop(key, None)
        elif op in ("delete_where", "clear", "drop"):
            delete_filter = change["metadata_filter"] if op == "delete_where" else "{}"
            for record_key, record in list(records_by_key.items()):
                if record_key[0] == key[0] and matches(
                    record["metadata"], delete_filter
                ):
                    del records_by_key[record_key]
    return list(records_by_key.values())
