"""Parse a byte-level BPE vocabulary from the JSON format of the ``tokenizers`` library."""

import json
import re
import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby

import regex
from tokenizers.pre_tokenizers import ByteLevel

from nearframe.llm.transducer import Vocabulary

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("lstrip", "rstrip", "single_word")


def parse_vocabulary(json_text: str) -> Vocabulary:
    """Parse tokenizer JSON into a vocabulary, ignoring its truncation and padding settings."""
    config = json.loads(json_text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _MODEL_OPTIONS)
        or any(token[option] for token in added_tokens for option in _TOKEN_OPTIONS)
    ):
        raise ValueError(
            "Only plain byte-level BPE with the standard split is supported."
        )
    alphabet = _build_byte_alphabet()
    token_to_id = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    id_to_bytes = {id_: token.encode() for token, id_ in special_tokens.items()}
    for token in token_to_id.keys() - special_tokens.keys():
        id_to_bytes[token_to_id[token]] = token.translate(alphabet).encode("latin-1")
    tokens = [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(token_to_id[left], token_to_id[right]) for left, right in pairs]
    return Vocabulary(tokens, merges, special_tokens, *_compile_split_patterns())


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the bytes they encode. Visible bytes encode as themselves."""
    escaped_bytes = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=256))


@cache
def _compile_split_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Compile the standard pre-tokenization regex for the BMP and for all of Unicode.

    The BMP (Basic Multilingual Plane) pattern is faster because its character classes are bitmaps.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def find_code_points(pattern: str, sample_char: str) -> list[int]:
        # Unicode versions differ between libraries, so defer to `tokenizers` for recent characters.
        return [
            ord(char)
            for char in regex.findall(pattern, all_chars)
            if unicodedata.category(char) != "Cn"
            or len(pre_tokenizer.pre_tokenize_str(sample_char + char)) == 1
        ]

    char_classes = (
        find_code_points(r"\p{L}", "a"),
        find_code_points(r"\p{N}", "1"),
        find_code_points(r"\s", "\t"),
    )

    def compile_pattern(max_code_point: int) -> re.Pattern:
        letter, digit, space = (
            _to_regex_ranges(c for c in chars if c <= max_code_point)
            for chars in char_classes
        )
        return re.compile(
            f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )

    return compile_pattern(0xFFFF), compile_pattern(sys.maxunicode)


def _to_regex_ranges(code_points: Iterable[int]) -> str:
    runs = (
        list(run)
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return "".join(rf"\U{run[0][1]:08x}-\U{run[-1][1]:08x}" for run in runs)
