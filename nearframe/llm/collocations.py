"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Texts are ASCII-lowercased, split into segments at ``. , ; : ! ?`` and line breaks, and tokenized
on spaces and tabs. Counts are computed per ``lang`` over the full texts, including overlapping
occurrences, using the weighted de Bruijn graph from ``nearframe.llm.de_bruijn``.

A null ``lang`` is treated as ``und``, and a null or empty text has no words. Duplicate rows are
counted each time they occur. Ids and all other columns are ignored. A language with no frequent
phrases produces no rows, and neither does an empty input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.de_bruijn import PHRASE_KEYS, PhraseGraph
from nearframe.operators.skew import first_k, salted_lookup
from nearframe.session import materialize

_SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    longest: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Phrases are ranked by score descending, then count descending, then UTF-8 byte order.
    """
    scored = score_phrases(PhraseGraph.of(docs, longest, min_count), nested_percent)
    order_by = ["score DESC", "occurrences DESC", "phrase"]
    ranked = first_k(scored.withColumn("k", F.lit(top)), ["lang"], order_by, top)
    return ranked.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang").columns
    )


def score_phrases(graph: PhraseGraph, nested_percent: int = 100) -> DataFrame:
    """Score each frequent phrase of two or more words by its lowest-scoring split point.

    A split scores ``floor(1000 * occurrences * total_words / (left_count * right_count))``,
    computed exactly; ties go to the first split. A phrase is excluded if a longer frequent phrase
    accounts for at least ``nested_percent`` of its occurrences. For a maximum-length phrase,
    ``passage_words`` is the length of the passage it always appears in, which distinguishes
    boilerplate fragments from complete phrases.
    """
    splits = (
        _select_candidates(graph, nested_percent)
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
        .selectExpr(
            "*",
            "substring_index(phrase, ' ', cut) AS left",
            "substring_index(phrase, ' ', cut - words) AS right",
        )
    )
    subphrases = graph.phrases.filter(f"words < {graph.longest}").select(
        *PHRASE_KEYS, "weight"
    )
    totals = subphrases.filter("phrase = ''").selectExpr(
        "lang", "weight AS total_words"
    )
    splits = salted_lookup(splits, totals, ["lang"], "phrase")
    for side in ("left", "right"):
        counts = subphrases.toDF("lang", side, f"{side}_count")
        splits = salted_lookup(splits, counts, ["lang", side], "phrase")

    numerator = f"CAST(occurrences AS decimal(19)) * total_words * {_SCORE_SCALE}"
    score_expr = (
        f"{numerator} DIV (CAST(left_count AS decimal(19)) * right_count) AS score"
    )
    weakest_split = F.expr(
        f"min(struct({score_expr}, cut, left_count, right_count)) AS weakest"
    )
    group_cols = [*PHRASE_KEYS, "occurrences", "total_words", "passage_words"]
    return (
        splits.groupBy(*group_cols).agg(weakest_split).select(*group_cols, "weakest.*")
    )


def _select_candidates(graph: PhraseGraph, nested_percent: int) -> DataFrame:
    """Return the edges on the compacted paths, plus the nodes not dominated by a single edge.

    Counts never increase as a phrase grows, so checking one-word extensions is sufficient.
    """
    longest = graph.longest
    edges_expr = f"""transform(sequence(1, size(path) - {longest - 1}),
        start -> array_join(slice(path, start, {longest}), ' '))"""
    path_edges = graph.paths().selectExpr(
        "lang", f"explode({edges_expr})", f"{longest}", "weight", "size(path)"
    )
    max_weight = "zeroifnull(greatest(heaviest_in.weight, heaviest_out.weight))"
    is_nested = f"{max_weight} > 0 AND 100 * {max_weight} >= {nested_percent} * weight"
    nodes = graph.phrases.filter(
        f"words BETWEEN 2 AND {longest - 1} AND NOT ({is_nested})"
    )
    stat_exprs = "words", "weight AS occurrences", "bigint(words) AS passage_words"
    return materialize(nodes.selectExpr(*PHRASE_KEYS, *stat_exprs).union(path_edges))
