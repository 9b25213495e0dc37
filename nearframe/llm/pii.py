"""PII detection and redaction using regex candidates, validators and context-word scoring.

Offsets are in code points, and end offsets are exclusive. A null or empty text has no spans. Texts
are scanned in linear time and never truncated. Results depend only on a row's text, so duplicate
rows and nulls in other columns have no effect, and empty input gives an empty result. Spans with
the same start offset follow recognizer order. Added columns replace input columns of the same
name.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearframe.llm.documents import add_columns, temp_column_name

Span = tuple[str, int, int, float]
SpanFinder = Callable[[str], Iterator[tuple[int, int]]]

CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2
# Context words that suggest a nearby number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build example invoice isbn order sample serial sku version".split()
)

_CONTEXT_WORD = re.compile("[a-z]+")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
# Card number formats: no separators, 4-4-4-4 and 4-6-5. Matches may overlap.
_CARD_LAYOUT = re.compile(
    r"(?<!\d)(?=([2-6]\d{3}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}))(?!\d))",
    re.ASCII,
)
_PEM_BOUNDARY = "-----{} [A-Z ]{{0,20}}PRIVATE KEY-----".format
_PLACEHOLDER = re.compile(r"(?i)[$<{\[].*|[*x.]+|pass(?:word)?|pwd|secret")
_IBAN = re.compile(
    r"\b[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)\b",
    re.ASCII,
)


@dataclass(frozen=True)
class Recognizer:
    """Detector for one type of PII.

    ``cue`` is a cheap RE2 prefilter that must match every text containing this type. ``propose``
    finds candidate spans and ``confirm`` validates them. ``score`` is the base confidence, and
    ``context`` lists the words that boost it.
    """

    kind: str
    cue: str
    propose: SpanFinder
    confirm: Callable[[str], bool]
    score: float
    context: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield validated spans with their scores. Substrings of a rejected match are not retried."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[end : end + CONTEXT_CHARS]
                nearby_words = set(_CONTEXT_WORD.findall(f"{before} {after}".lower()))
                boost = CONTEXT_BOOST * bool(
                    nearby_words.intersection(self.context.split())
                )
                penalty = CONTEXT_PENALTY * bool(nearby_words & NEGATIVE_CONTEXT_WORDS)
                yield self.kind, start, end, round(
                    min(max(self.score + boost - penalty, 0), 1), 6
                )


def matches(pattern: str, group: int = 0) -> SpanFinder:
    """Return a finder that yields the span of ``group`` in each leftmost, non-overlapping match."""
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain first and extending left.

    Matching the local part first would take quadratic time on long words.
    """
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, domain.end()


def account_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans.

    A short word after an IBAN looks like another group, so trailing groups are dropped until the
    value validates.
    """
    cursor = 0
    while match := _IBAN.search(text, cursor):
        value = match[0]
        while " " in value and not is_iban(value):
            value = value.rpartition(" ")[0]
        cursor = match.start() + len(value)
        yield match.start(), cursor


def embedded_cards(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate card spans adjacent to other digits, such as an expiry date or a CVV."""
    for digit_run in _DIGIT_GROUPS.finditer(text):
        if not is_card_number(digit_run[0]):
            yield from (
                match.span(1)
                for match in _CARD_LAYOUT.finditer(text, *digit_run.span())
            )


def is_card_number(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled_sum) % 10 == 0


def is_iban(value: str) -> bool:
    """Return whether the value has 15 to 34 characters and passes the ISO 7064 mod-97 check."""
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(value: str) -> bool:
    """Return whether a nine-digit value passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(value))
        )
        % 10
        == 0
    )


def is_social_security_number(value: str) -> bool:
    """Return whether the area, group and serial numbers are all in valid SSN ranges."""
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(value: str) -> bool:
    """Return whether every octet is at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    """Return whether the value is a valid IPv6 address with at least one decimal digit."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return bool(_extract_digits(value))


def is_phone_number(value: str) -> bool:
    """Return whether the value has 10 to 15 digits."""
    return 10 <= len(_extract_digits(value)) <= 15


def looks_generated(value: str) -> bool:
    """Return whether the value looks random enough to be a key rather than a placeholder or name."""
    return len(set(value)) >= 8 and bool(_extract_digits(value))


def is_filled_in(value: str) -> bool:
    """Return whether a password is a real value rather than a variable, mask or field name."""
    return not _PLACEHOLDER.fullmatch(value)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


# These base scores are high enough that the context penalty never takes them below 0.5.
CORE_RECOGNIZERS = (
    Recognizer("email", "@", mail_addresses, bool, 0.9, "contact email mail mailto"),
    Recognizer(
        "ip",
        "[0-9]",
        matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        is_ipv4,
        0.7,
        "address client host ip login",
    ),
    Recognizer(
        "card",
        "[0-9]",
        matches(_DIGIT_GROUPS.pattern),
        is_card_number,
        0.8,
        "amex card credit debit mastercard visa",
    ),
    Recognizer(
        "phone",
        "[0-9]",
        matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        is_phone_number,
        0.75,
        "call fax mobile phone tel",
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "embedded_card",
        "[0-9]",
        embedded_cards,
        is_card_number,
        0.4,
        "amex card credit cvc cvv debit exp expires expiry mastercard visa",
    ),
    Recognizer(
        "iban",
        "[0-9]",
        account_numbers,
        is_iban,
        0.8,
        "account bank bic iban transfer",
    ),
    Recognizer(
        "ssn",
        "[0-9]",
        matches(r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"),
        is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "routing",
        "[0-9]",
        matches(r"\b\d{9}\b"),
        is_routing_number,
        0.3,
        "aba bank routing wire",
    ),
    Recognizer(
        "local_phone",
        "[0-9]",
        matches(r"(?<![\w+(])(?<!\d[ .-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"),
        is_phone_number,
        0.35,
        "call fax mobile phone tel",
    ),
    Recognizer(
        "ipv6",
        "[:=]",
        matches(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        is_ipv6,
        0.6,
        "address client host ip ipv login",
    ),
    Recognizer(
        "secret",
        "[:=]",
        matches(
            r"""(?i)(?:key|password|secret|token)["']? ?[:=] ?["']?([\w+/-]{16,}+)""", 1
        ),
        looks_generated,
        0.4,
        "access api auth bearer password private secret token",
    ),
    Recognizer(
        "url_password",
        "@",
        matches(r"://[^\s:/@]*+:([^\s/?#@]++)@", 1),
        is_filled_in,
        0.6,
        "connect database login password user",
    ),
    Recognizer(
        "private_key",
        "PRIVATE KEY",
        matches(rf"{_PEM_BOUNDARY('BEGIN')}(?:[^-]|-(?!-))++{_PEM_BOUNDARY('END')}"),
        looks_generated,
        0.9,
        "pem rsa ssh",
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the kind, start, end and score of each match scoring at least ``min_score``."""

    def detect_batch(texts: pa.Array) -> dict[str, list]:
        return {"spans": _spans(texts, recognizers, min_score)}

    schema = "spans array<struct<kind: string, start: int, end: int, score: double>>"
    return add_columns(docs, detect_batch, schema)


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``. Nulls stay null.

    Overlapping spans are merged and replaced with the first span's placeholder.
    """
    temp_column = temp_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> dict[str, list]:
        texts_with_spans = zip(texts, _spans(texts, recognizers, min_score))
        return {
            temp_column: [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    redacted = add_columns(docs, redact_batch, f"{temp_column} string")
    return redacted.withColumn("text", F.coalesce(temp_column, "text")).drop(
        temp_column
    )


def _spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    prefilters = {recognizer.cue for recognizer in recognizers}
    candidate_rows = {
        pattern: np.flatnonzero(pc.match_substring_regex(texts, pattern))
        for pattern in prefilters
    }
    for recognizer in recognizers:
        for row in candidate_rows[recognizer.cue]:
            spans_by_row[row] += (
                s for s in recognizer.spans(texts[row].as_py()) if s[3] >= min_score
            )
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
