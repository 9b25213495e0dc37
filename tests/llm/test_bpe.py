"""Test streaming BPE encoding and decoding against ``tokenizers`` run on whole texts."""

import hashlib
import os
import random
import re
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from nearframe.llm import bpe
from nearframe.llm.jobs import tokenize_corpus
from nearframe.llm.tokenizer_file import parse_vocabulary
from nearframe.llm.transducer import Decoder, Encoder, PieceCache, Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    create_documents_df,
    add_extra_columns,
)

NO_SPLIT_PATTERNS = [re.compile(".+")] * 2


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def vocabulary():
    return parse_vocabulary(get_tokenizer_path().read_text())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path()))


def chunks(sequence, rng, max_size):
    end = 0
    while end < len(sequence):
        start, end = end, end + rng.randint(0, max_size)
        yield sequence[start:end]


def encode_streaming(encoder, text_chunks):
    return [token for chunk in text_chunks for token in encoder.feed(chunk)] + list(
        encoder.finish()
    )


def test_encoding_matches_reference_for_random_chunking(vocabulary, library):
    rng = random.Random(0)
    encoder = Encoder(vocabulary)
    fragments = [*"'' \n\tlsrev1!é😀中\x1c\x85\xa0", "   ", "the", "'ll", "..."]
    fragments += ["<|endoftext|>", "<|endof"]
    for _ in range(4000):
        text = "".join(
            fragment * rng.choice([1, 1, 1, 2, 7])
            for fragment in rng.choices(fragments, k=16)
        )
        actual = encode_streaming(encoder, chunks(text, rng, rng.choice([1, 3, 40])))
        assert actual == library.encode(text, add_special_tokens=False).ids, text


def test_pre_tokenization_matches_reference_across_unicode(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        sys.maxunicode,
    ]
    for prefix in "a1\t":
        text = "".join(prefix + chr(code_point) for code_point in code_points)
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [
            match.span() for match in vocabulary.full_split.finditer(text)
        ] == expected


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoin", "0123456789", "-=*'", " \n", "中文é", "ÃÂ"]
)
def test_encodes_long_piece_in_constant_memory(vocabulary, library, alphabet):
    rng = random.Random(1)
    encoder = Encoder(vocabulary)
    ids = []
    text = "".join(rng.choices(alphabet, k=20_000))
    for chunk in chunks(text, rng, 300):
        ids += encoder.feed(chunk)
        assert encoder.held < 2 * vocabulary.lookahead + 32 < 2000
    assert ids + list(encoder.finish()) == library.encode(text).ids


def test_shared_cache_is_bounded_and_retains_early_entries(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr("nearframe.llm.transducer._CACHED_PIECES", 16)
    piece_cache = PieceCache(vocabulary)
    for text in ("early", generate_text(1, 500), generate_text(2, 500)):
        assert (
            list(Encoder(vocabulary, piece_cache).finish(text))
            == library.encode(text).ids
        )
        assert "early" in piece_cache and len(piece_cache) <= 16


def test_lookahead_covers_right_to_left_merge_chain():
    letters = b"abcdefghijklmnopqrst"
    merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [bytes([n]) for n in range(256)] + list(map(bytes, merges))
    chained_vocab = Vocabulary(tokens, merges, {}, *NO_SPLIT_PATTERNS)
    assert chained_vocab.merge(letters)[0] != chained_vocab.merge(letters[:-1])[0]
    assert chained_vocab.lookahead == len(letters) - 1


def test_tokens_beyond_lookahead_are_stable_for_random_merges():
    rng = random.Random(2)
    for _ in range(300):
        tokens = [bytes([n]) for n in range(256)]
        mergeable_ids = list(b"abc")
        merges = []
        for _ in range(rng.randint(1, 9)):
            left, right = rng.choices(mergeable_ids, k=2)
            if tokens[left] + tokens[right] not in tokens:
                merges.append((left, right))
                mergeable_ids.append(len(tokens))
                tokens.append(tokens[left] + tokens[right])
        small_vocab = Vocabulary(tokens, merges, {}, *NO_SPLIT_PATTERNS)
        text = "".join(rng.choices("abc", k=400))
        assert encode_streaming(
            Encoder(small_vocab), chunks(text, rng, 9)
        ) == small_vocab.merge(text.encode())


def test_decoding_matches_reference_for_random_tokens(vocabulary, library):
    rng = random.Random(3)
    decoder = Decoder(vocabulary)
    for _ in range(3000):
        ids = [rng.randrange(rng.choice([256, 256, 50_400])) for _ in range(12)] + [
            50_256,
            172,
        ]
        text = "".join(map(decoder.feed, chunks(ids, rng, 2))) + decoder.finish()
        assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        parse_vocabulary(get_tokenizer_path("word_bpe_49k.json").read_text())


def test_tokenize_corpus_digests_match_reference(spark, data_dirs, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = pq.read_table(data_dirs["sample"] / "documents.parquet").sort_by("doc_id")[
        "text"
    ]
    rows = by_id(tokenize_corpus(spark, str(data_dirs["sample"])))
    for text, row in zip(texts.to_pylist(), rows, strict=True):
        ids = library.encode(text).ids
        assert row[1:] == (
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(text),
        )


def test_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(
    spark, vocabulary, library
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "a<|endoftext|> b")]
    docs = add_extra_columns(create_documents_df(spark, rows), "token_ids", "decoded")
    decoded_rows = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )
    token_ids_df = spark.sql(
        "VALUES (0, NULL), (1, array(64, NULL, -1, 65)) AS t(doc_id, token_ids)"
    )
    assert [row.decoded for row in by_id(bpe.decode(token_ids_df, vocabulary))] == [
        "",
        "ab",
    ]
    assert bpe.encode_and_decode(docs.limit(0), vocabulary).collect() == []
