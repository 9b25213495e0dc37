"""Tests for embedding model invocation and the built-in models."""

import math

import numpy as np
import pytest

from nearframe.models import (
    JoinedWordVectors,
    LetterCounts,
    WordVectors,
    word_vector_model,
)
from nearframe.operators.embedding import (
    embed_documents,
    embed_queries,
    encode_documents,
    broadcast_model,
)
from nearframe.sources.tables import SCHEMAS, create_local_df
from tests.models import LengthModel
from tests.support import create_session_with_sizes, values


def make_batch_model(embed_documents):
    model = LengthModel()
    model.embed_documents = embed_documents
    return model


def vectors(spark, texts, embed_fn, model):
    rows = [{"n": n, "text": text} for n, text in enumerate(texts)]
    embedded_df = embed_fn(
        create_local_df(spark, rows, "n int, text string"), model, "text"
    )
    return [vector for _, vector in values(embedded_df, "n", "embedding")]


def test_documents_and_queries_use_separate_encoders(spark):
    model = make_batch_model(lambda texts: [[-1.0, len(text)] for text in texts])
    assert vectors(spark, ["ab", None, ""], embed_documents, model) == [
        [-1, 2],
        None,
        [-1, 0],
    ]
    assert vectors(spark, ["ab", None, ""], embed_queries, model) == [
        [1, 2],
        None,
        [1, 0],
    ]


def test_unimplemented_batch_method_falls_back_with_warning(caplog):
    def raise_not_implemented(texts):
        raise NotImplementedError

    assert encode_documents(
        make_batch_model(raise_not_implemented), ["abc"]
    ).tolist() == [[1, 3]]
    assert "one text at a time" in caplog.text


def test_missing_batch_method_falls_back_with_warning(caplog):
    assert encode_documents(LetterCounts(), ["abbA é"]).tolist() == [[1, 2] + [0] * 24]
    assert "one text at a time" in caplog.text


def test_other_model_errors_propagate():
    with pytest.raises(ZeroDivisionError):
        encode_documents(make_batch_model(lambda texts: 1 / 0), ["a"])
    with pytest.raises(AttributeError):
        encode_documents(make_batch_model(lambda texts: texts.misspelled), ["a"])


@pytest.mark.parametrize("answer", [[[1.0]], [[1.0], [1.0, 2.0]], [[1.0], [math.nan]]])
def test_rejects_missing_ragged_or_non_finite_vectors(answer):
    with pytest.raises(ValueError):
        encode_documents(make_batch_model(lambda texts: answer), ["a", "b"])


@pytest.mark.parametrize(
    ("limit", "kind"), [(10**6, WordVectors), (50, JoinedWordVectors)]
)
def test_word_vector_models_sum_all_tokens_for_any_vocabulary_size(spark, limit, kind):
    session = create_session_with_sizes(spark, broadcastBytes=limit)
    weights = {"oak": [3, 0], "elm": [0, 2], "anti": [-3, 0]}
    tokens = [{"token": token, "weights": vector} for token, vector in weights.items()]
    model = word_vector_model(
        create_local_df(session, tokens, SCHEMAS["token_vectors"]), 2
    )
    expected = {
        "oak elm elm": [0.6, 0.8],
        "ELM9Oakéelm, unknown": [0.6, 0.8],
        "oak anti": [0, 0],
        "oa\N{KELVIN SIGN} oaks": [0, 0],
        "": [0, 0],
        "filler " * 50_000 + "elm": [0, 1],
    }
    assert isinstance(model, kind)
    actual = vectors(session, list(expected), embed_documents, model)
    assert actual == [pytest.approx(vector) for vector in expected.values()]


def test_in_memory_and_joined_word_vectors_are_identical(spark):
    rng = np.random.default_rng(0)
    words = [first + second for first in "zyx" for second in "abcdefghij"]
    weights = rng.normal(size=(30, 8)) * 10.0 ** rng.integers(-9, 9, (30, 8))
    tokens = [
        {"token": word, "weights": row.tolist()} for word, row in zip(words, weights)
    ]
    texts = [" ".join(rng.choice([*words, "unknown"], 80)) for _ in range(50)]
    in_memory, joined = (
        word_vector_model(create_local_df(session, tokens, SCHEMAS["token_vectors"]), 8)
        for session in (spark, create_session_with_sizes(spark, broadcastBytes=1000))
    )
    assert isinstance(joined, JoinedWordVectors)
    assert np.array_equal(
        joined.embed_documents(texts), in_memory.embed_documents(texts)
    )
    assert np.array_equal(joined.embed_query(texts[0]), in_memory.embed_query(texts[0]))


def test_model_broadcast_is_size_checked_and_cached_until_model_changes(spark):
    model = LengthModel()
    first_broadcast = broadcast_model(spark, model)
    assert broadcast_model(spark.newSession(), model) is first_broadcast
    model.refused = "x" * 10_000
    assert broadcast_model(spark, model) is not first_broadcast
    with pytest.raises(ValueError, match="modelBytes"):
        broadcast_model(create_session_with_sizes(spark, modelBytes=10_000), model)
