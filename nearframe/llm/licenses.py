"""License detection: find notices and SPDX tags in one Aho-Corasick pass, then evaluate the tags.

Phrases match whole consecutive words, ignoring ASCII case. A word is a sequence of ASCII letters,
digits and non-ASCII characters. Null or empty texts have no words and no matches, and long texts
are never truncated. Results depend only on the text, so duplicate rows and nulls in other columns
need no special handling, and empty input produces empty output. Phrases that start at the same word
are all reported, longest first. Output columns overwrite input columns of the same name.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nearframe.llm.documents import add_columns

# Maps each notice phrase, as lowercase words, to its license label.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2 0": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd 2 clause license": "bsd-2-clause",
    "bsd 3 clause license": "bsd-3-clause",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution no derivative works": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "creative commons attribution noncommercial noderivs": "cc-by-nc-nd",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by sa": "cc-by-sa",
    "creativecommons org licenses by nd": "cc-by-nd",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nc sa": "cc-by-nc-sa",
    "creativecommons org licenses by nc nd": "cc-by-nc-nd",
    "creativecommons org publicdomain zero": "cc0-1",
    "cc0 1 0": "cc0-1",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# The default policy: licenses that require at most attribution.
PERMISSIVE_LICENSES = frozenset(
    """0bsd apache-2 bsd bsd-2-clause bsd-3-clause cc-by cc0-1 isc mit public-domain
    unlicense""".split()
)

# Label prefixes of common SPDX identifiers. A policy may list additional licenses.
LICENSE_FAMILIES = frozenset(
    """0bsd afl agpl apache apsl artistic beerware blueoak bsd bsl busl cc cc0 cddl cdla cecill cpal
    cpl curl ecl elastic epl eupl gfdl gpl hpnd icu isc json lgpl licenseref lppl mit mpl ms
    mulanpsl ncsa odbl odc ofl ogl openssl osl pddl php postgresql psf python ruby sspl unicode
    unlicense upl vim w3c wtfpl x11 zlib zpl""".split()
)

_RIGHTS_RESERVED_LABEL = NOTICES["all rights reserved"]
_SPDX_TAG = "spdx license identifier"
# Heuristic: unlike ordinary words, most identifiers start with two capitals or include a version.
_IDENTIFIER = r"(?!(?:AND|OR|WITH)\b)(?:0?[A-Z]{2}|[A-Za-z-]++\d)[\w.+:-]*+"
_VALUE_CHARACTER = r"(?!(?i:spdx[\W_]++license))[A-Za-z0-9.+:() \t-]"
_TAG_VALUE = re.compile(
    rf"[A-Za-z]+[ \t]*:[ \t]*((?:{_VALUE_CHARACTER}|[,/](?= ?{_IDENTIFIER}))*+)".encode()
)
_LEXEME = re.compile(r"[(),/]|[^\s(),/]*[^\s(),/.-]|[.-]+")
# Matches trailing text that shows the longest well-formed expression is only part of the tag.
_CONTINUATION = re.compile(
    rf"\s*(?:[)\d]|(?:AND|OR|WITH)\b|(?:[,/]|(?i:and|or|with|plus)\b)[\s(]*{_IDENTIFIER})"
)
_LIST_SEPARATOR = re.compile("[,/]")
_TOKEN = re.compile(r"[()]|[^\s()]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_BROKEN_TAG_SCORE = 0.3

_SCHEMA = """n_words long, notices array<struct<word: long, phrase: string, label: string>>,
    tags array<struct<expression: string, valid: boolean, permitted: boolean>>,
    licenses array<string>, permitted boolean, score double"""


class _PhraseMatch(NamedTuple):
    start: int
    end: int
    phrase: str


def scan_licenses(
    docs: DataFrame,
    policy: Collection[str] = PERMISSIVE_LICENSES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """Scan each text for license information and add the following columns.

    - ``n_words``: the word count.
    - ``notices``: every phrase match, with the zero-based index of its first word.
    - ``tags``: every ``SPDX-License-Identifier:`` expression, evaluated against ``policy``, an
      allowlist of identifiers or labels. The expression is the longest well-formed prefix of the
      rest of the line. It is invalid if it names an unknown license or clearly continues past that
      prefix.
    - ``licenses``: the sorted labels from notices and tags, excluding phrases nested in a longer
      phrase or a tag.
    - ``permitted``: whether the policy allows all tags or, if there are none, all notices. Null if
      there are neither. "All rights reserved" appears at the top of many license texts, so it only
      counts when no license is named.
    - ``score``: the confidence of the strongest evidence, from 1 for a valid tag to 0 for none.
    """
    policy = {" ".join(map(label_of, allowed.split())) for allowed in policy}

    def scan_batch(texts: pa.Array) -> list[tuple]:
        automaton = ahocorasick.Automaton()
        for phrase in (*notices, _SPDX_TAG):
            words = phrase.encode().translate(_WORD_TRANSLATION_TABLE).split()
            automaton.add_word(_join_padded(words), (phrase, len(words)))
        automaton.make_automaton()
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return [
            _scan_text(raw_text, automaton, policy, notices) for raw_text in raw_texts
        ]

    return add_columns(docs, scan_batch, _SCHEMA)


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix labels and operators using the shunting-yard algorithm.

    WITH binds tighter than AND, and AND tighter than OR. Commas and slashes are ambiguous, so they
    are parsed as the more restrictive AND. Raises ``ValueError`` if the expression is malformed.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in _TOKEN.findall(_LIST_SEPARATOR.sub(" and ", expression.lower())):
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r} in {expression!r}.")
        expects_operand = token in _PRECEDENCE or token == "("
        if token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        elif token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError(f"Unopened bracket in {expression!r}.")
            operator_stack.pop()
        else:
            output.append(label_of(token))
    if expects_operand or "(" in operator_stack:
        raise ValueError(f"{expression!r} is incomplete.")
    return output + operator_stack[::-1]


def evaluate_expression(
    expression: str, policy: Collection[str]
) -> tuple[bool, set[str]]:
    """Return whether ``policy`` satisfies the expression, and the license labels it references.

    A license exception only adds permissions, so ``A WITH E`` is allowed if the policy lists
    either ``a`` or ``a with e``.
    """
    stack: list[tuple[bool, str | None]] = []
    labels: list[str] = []
    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append((token in policy, token))
            labels.append(token)
            continue
        (right, exception), (left, label) = stack.pop(), stack.pop()
        if token != "with":
            stack.append((left and right if token == "and" else left or right, None))
        elif label and exception:
            stack.append((left or f"{label} with {labels[-1]}" in policy, None))
            labels.pop()
        else:
            raise ValueError(
                f"WITH needs one license and one exception in {expression!r}."
            )
    return stack[0][0], set(labels)


def label_of(identifier: str) -> str:
    """The label of an SPDX identifier, such as ``gpl-3`` for ``GPL-3.0-or-later``."""
    name = re.sub(
        r"(?<=\d)(\.0)?(-only|-or-later|\+)?$", "", identifier.lower(), count=1
    )
    return re.sub(r"-[\d.]+$", "", name) if name.startswith("cc-by") else name


def _join_padded(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match; decode one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_phrase_matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[_PhraseMatch]:
    end_word, prev_end_index = 0, 0
    for end_index, (phrase, num_words) in automaton.iter(padded_text):
        end_word += padded_text.count(" ", prev_end_index, end_index)
        prev_end_index = end_index
        yield _PhraseMatch(end_word - num_words, end_word, phrase)


def _scan_text(
    raw_text: bytes,
    automaton: ahocorasick.Automaton,
    policy: Collection[str],
    notices: Mapping[str, str],
) -> tuple:
    normalized = raw_text.translate(_WORD_TRANSLATION_TABLE)
    words = normalized.split()
    hits = sorted(
        _find_phrase_matches(_join_padded(words), automaton),
        key=lambda hit: (hit.start, -hit.end),
    )
    offsets = (
        _word_offsets(normalized)
        if any(hit.phrase == _SPDX_TAG for hit in hits)
        else None
    )

    tags = []
    tag_labels = set()
    notice_labels = set()
    covered_end = 0
    for hit in hits:
        if hit.phrase != _SPDX_TAG:
            if hit.end > covered_end:
                notice_labels.add(notices[hit.phrase])
                covered_end = hit.end
        elif tag_match := _TAG_VALUE.match(raw_text, offsets[hit.end - 1]):
            expression = _extract_longest_expression(tag_match[1].decode())
            try:
                permitted, labels = _evaluate_tag(
                    expression, tag_match[1].decode(), policy
                )
            except ValueError:
                tags.append((tag_match[1].decode().rstrip(), False, False))
            else:
                tags.append((expression, True, permitted))
                tag_labels |= labels
                covered_end = np.searchsorted(
                    offsets, tag_match.start(1) + len(expression)
                )

    notice_hits = [
        (hit.start, hit.phrase, notices[hit.phrase])
        for hit in hits
        if hit.phrase != _SPDX_TAG
    ]
    effective_labels = notice_labels - {_RIGHTS_RESERVED_LABEL} or notice_labels
    policy_results = [permitted for *_, permitted in tags] or [
        label in policy for label in effective_labels
    ]
    score = (
        _TAG_SCORE
        if tag_labels
        else _NOTICE_SCORE if notice_labels else _BROKEN_TAG_SCORE * bool(tags)
    )
    permitted = all(policy_results) if policy_results else None
    return (
        len(words),
        notice_hits,
        tags,
        sorted(tag_labels | notice_labels),
        permitted,
        score,
    )


def _extract_longest_expression(line: str) -> str:
    """Return the longest prefix of ``line`` that is a well-formed expression.

    Text extraction often drops the line break after a tag, so prose may follow the expression.
    """
    end, depth, expects_operand = 0, 0, True
    for lexeme in _LEXEME.finditer(line):
        is_operator = lexeme[0].lower() in (*_PRECEDENCE, ",", "/")
        depth += (lexeme[0] == "(") - (lexeme[0] == ")")
        if depth < 0 or expects_operand == (is_operator or lexeme[0] == ")"):
            break
        expects_operand = is_operator or lexeme[0] == "("
        if not expects_operand and not depth:
            if end and not (lexeme[0] == ")" or _is_identifier(lexeme[0])):
                break
            end = lexeme.end()
    return line[:end]


def _is_identifier(word: str) -> bool:
    return (
        "-" in word
        or word.lower() in LICENSE_FAMILIES
        or bool(re.match(_IDENTIFIER, word))
    )


def _evaluate_tag(
    expression: str, line: str, policy: Collection[str]
) -> tuple[bool, set[str]]:
    permitted, labels = evaluate_expression(expression, policy)
    unknown_labels = {
        label for label in labels if label.partition("-")[0] not in LICENSE_FAMILIES
    }
    if unknown_labels.difference(policy) or _CONTINUATION.match(line, len(expression)):
        raise ValueError(f"{line!r} names an unknown license or is unfinished.")
    return permitted, labels


def _word_offsets(normalized: bytes) -> np.ndarray:
    in_word = np.frombuffer(b" " + normalized, np.uint8) != ord(" ")
    return np.flatnonzero(in_word[1:] & ~in_word[:-1])
