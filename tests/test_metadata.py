"""Filters compare parsed JSON values, not their raw text. The malformed inputs are synthetic."""

import pytest

from nearframe.functions.metadata import is_json_object, get_string_field
from nearframe.operators.filters import matches, with_signature
from nearframe.sources.tables import create_local_df
from tests import brute_force
from tests.support import create_session_with_sizes, values

VALUES = [
    *[
        "3",
        "3.0",
        "3e0",
        "30e-1",
        '"3"',
        "300",
        "3e2",
        "300.00",
        "0.00003",
        "3e-5",
        "-3",
    ],
    *["0", "-0", "-0.0", "0e5", "1", "true", '"true"', "false", "null", '"null"', '""'],
    *[
        "9007199254740992",
        "9007199254740993",
        "1e22",
        "10000000000000000000000",
        "1e300",
    ],
    *[
        '"é"',
        r'"\u00e9"',
        r'"e\u0301"',
        r'"\ud83c\udf32"',
        '"\U0001f332"',
        r'"a\/b"',
        '"a/b"',
    ],
    *[
        r'"a\nb"',
        r'"a\\nb"',
        r'"\""',
        '"3.0"',
        '"3.0E2"',
        "[]",
        "{}",
        "[1, 2]",
        "[2, 1]",
    ],
    *["[1.0, 2e0]", '{"x": 1, "y": [null]}', '{"y": [null], "x": 1e0}', '{"x": 1}'],
]
JSON_OBJECTS = [
    *(f'{{"v": {value}}}' for value in VALUES),
    *[
        "{}",
        " {\n} ",
        '{"V": 3}',
        r'{"\u0076": 3}',
        '{"": 3}',
        '{"v.x": 1}',
        r'{"a\nb": 1}',
    ],
    *[
        '{"v": 3, "w": null}',
        '{"w": null, "v": 3.0}',
        '{"v": 3, "w": 1, "a": 2}',
        '{"a":2,"w":1}',
    ],
]
INVALID_JSON_OBJECTS = [
    *[
        None,
        "",
        " ",
        "3",
        '"v"',
        "null",
        "[]",
        '[{"v": 3}]',
        '{"v": 3',
        "{'v': 3}",
        "{v: 3}",
    ],
    *[
        '{"v": 3,}',
        '{"v": NaN}',
        '{"v": 03}',
        '{"v": 3} x',
        '{"v": 3}{}',
        '{"v": 3},{}',
    ],
    *['{"v": 3}}', '{"v": 3}]', '{"v": 3},"w":1', '{"v": "a\nb"}', '{"v": 3} // note'],
    *["}", "3}", '1,"v":{"v": 3}', 'null,"w":{}'],
]
METADATA_TEXTS = JSON_OBJECTS + INVALID_JSON_OBJECTS


def create_numbered_df(spark, column, texts=METADATA_TEXTS):
    rows = [{"n": n, column: text} for n, text in enumerate(texts)]
    return create_local_df(spark, rows, f"n int, {column} string")


def test_is_json_object_accepts_only_strict_json_objects(spark):
    objects = create_numbered_df(spark, "text").filter(is_json_object("text"))
    assert values(objects, "text") == sorted(JSON_OBJECTS)


@pytest.mark.parametrize(
    "sizes", [{}, {"broadcastBytes": 0}], ids=["broadcast", "shuffled"]
)
def test_filters_match_exactly_the_records_with_equal_values(spark, sizes):
    session = create_session_with_sizes(spark, **sizes)
    filters = with_signature(
        create_numbered_df(session, "metadata_filter")
    ).withColumnRenamed("n", "asked")
    actual = values(
        matches(create_numbered_df(session, "metadata"), filters, ["n"], scope=()),
        "asked",
        "n",
    )
    assert [
        (METADATA_TEXTS[filter_idx], METADATA_TEXTS[record_idx])
        for filter_idx, record_idx in actual
    ] == [
        (filter_text, text)
        for filter_text in METADATA_TEXTS
        for text in METADATA_TEXTS
        if brute_force.matches(text, filter_text)
    ]


def test_get_string_field_unescapes_strings_and_ignores_other_types(spark):
    texts = [
        r'{"v": "\u00e9\""}',
        '{"v": ""}',
        '{"v": 3}',
        '{"w": {"v": "x"}}',
        '{"v": "x"',
        None,
    ]
    fields = create_numbered_df(spark, "text", texts).withColumn(
        "v", get_string_field("text", "v")
    )
    assert [field for _, field in values(fields, "n", "v")] == [
        'é"',
        "",
        None,
        None,
        None,
        None,
    ]
