"""Tests for detecting license notices and SPDX tags and evaluating SPDX expressions."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearframe.llm.licenses import (
    evaluate_expression,
    label_of,
    scan_licenses,
    to_postfix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    create_documents_df,
    collect_sorted_tuples,
    add_extra_columns,
)

LICENSE_EXPRESSIONS = st.recursive(
    st.sampled_from(
        ["MIT", "GPL-3.0", "MIT WITH Some-exception", "GPL-3.0 WITH Some-exception"]
    ),
    lambda inner: st.one_of(
        inner.map("({})".format),
        st.tuples(inner, st.sampled_from(["AND", "OR"]), inner).map(" ".join),
    ),
)


@given(LICENSE_EXPRESSIONS)
def test_expressions_evaluate_like_python_conditions(expression):
    normalized = expression.lower().replace(" with some-exception", "")
    condition = normalized.replace("mit", "True").replace("gpl-3.0", "False")
    assert evaluate_expression(expression, {"mit"})[0] == eval(condition)


def test_with_operator_has_highest_precedence_and_can_be_allowlisted_as_pair():
    assert to_postfix("a OR b AND c WITH d") == [
        "a",
        "b",
        "c",
        "d",
        "with",
        "and",
        "or",
    ]
    expression = "GPL-2.0-only WITH Classpath-exception-2.0"
    assert evaluate_expression(expression, {"gpl-2 with classpath-exception-2"}) == (
        True,
        {"gpl-2"},
    )
    assert evaluate_expression(expression, {"classpath-exception-2"}) == (
        False,
        {"gpl-2"},
    )
    assert evaluate_expression("(" * 5000 + "MIT" + ")" * 5000, {"mit"}) == (
        True,
        {"mit"},
    )


@pytest.mark.parametrize(
    "broken",
    ["", "MIT OR", "AND MIT", "MIT ISC", "(MIT", "MIT)", "()", "(a OR b) WITH c"],
)
def test_rejects_malformed_expressions(broken):
    with pytest.raises(ValueError):
        evaluate_expression(broken, {"mit"})


def test_spdx_identifiers_normalize_to_notice_labels():
    identifiers = [
        "Apache-2.0",
        "GPL-3.0-or-later",
        "LGPL-2.1+",
        "CC-BY-NC-4.0",
        "CC0-1.0",
        "0BSD",
    ]
    labels = ["apache-2", "gpl-3", "lgpl-2.1", "cc-by-nc", "cc0-1", "0bsd"]
    assert list(map(label_of, identifiers)) == labels


def test_tags_take_precedence_over_notices_and_longest_phrase_wins(spark):
    tag = "SPDX-License-Identifier:"
    expected = {
        f"é /* {tag} (MIT OR GPL-3.0+) */ All rights reserved.": (
            ["all-rights-reserved", "gpl-3", "mit"],
            True,
            1,
        ),
        f"# {tag} MIT\n<!-- {tag} CC-BY-NC-SA-4.0 -->": (
            ["cc-by-nc-sa", "mit"],
            False,
            1,
        ),
        f"{tag} MIT OR": ([], False, 0.3),
        "what an SPDX license identifier is": ([], None, 0),
        "Creative Commons Attribution-NonCommercial": (["cc-by-nc"], False, 0.8),
        "Released under the MIT\nLicense.": (["mit"], True, 0.8),
        "thunder the mit license": ([], None, 0),
    }
    rows = by_id(scan_licenses(documents(spark, list(expected))))
    assert [(row.licenses, row.permitted, row.score) for row in rows] == list(
        expected.values()
    )
    assert rows[0].tags == [("(MIT OR GPL-3.0+)", True, True)]
    assert rows[1].notices == [
        (7, "cc by nc sa", "cc-by-nc-sa"),
        (7, "cc by nc", "cc-by-nc"),
    ]


def test_tag_parsing_includes_license_lists_and_ignores_trailing_text(spark):
    expected = {
        "MIT/GPL-3.0": (["gpl-3", "mit"], False),
        "MIT, Apache-2.0": (["apache-2", "mit"], True),
        "MIT, see the file // GPL": (["mit"], True),
        "MIT pragma solidity ^0.8.0;": (["mit"], True),
        "(MIT OR GPL-2.0) Text under CC BY-SA": (["cc-by-sa", "gpl-2", "mit"], True),
        "Apache-2.0 See the LICENSE file": (["apache-2"], True),
        "MIT Copyright 2020 ACME Inc": (["mit"], True),
        "Unlicense This is free software": (["unlicense"], True),
        "MIT and comes without warranty": (["mit"], True),
        "MIT AND Secret": ([], False),
        "MIT or Other-1.0": ([], False),
        "TODO": ([], False),
        "Apache-2.0. All rights reserved": (["all-rights-reserved", "apache-2"], True),
        "GPL-3.0 OR Unlicense": (["gpl-3", "unlicense"], True),
        "MIT plus GPL-3.0": ([], False),
        "BSD 4-Clause": ([], False),
    }
    texts = [f"SPDX-License-Identifier: {value}" for value in expected]
    rows = by_id(scan_licenses(documents(spark, texts)))
    assert [(row.licenses, row.permitted) for row in rows] == list(expected.values())


def test_allowlist_accepts_spdx_identifiers_and_custom_licenses(spark):
    with_exception = "GPL-2.0-only WITH Classpath-exception-2.0"
    texts = [
        f"SPDX-License-Identifier: {value}"
        for value in ("MIT", with_exception, "Own-1.0", "GPL-2.0")
    ]
    rows = by_id(
        scan_licenses(documents(spark, texts), {"MIT", with_exception, "Own-1.0"})
    )
    assert [(row.permitted, row.score) for row in rows] == [
        *[(True, 1)] * 3,
        (False, 1),
    ]


def test_many_tags_on_one_line_are_parsed_separately(spark):
    line = "SPDX-License-Identifier: MIT " * 20_000 + "SPDX-License-Identifier: GPL-3.0"
    (row,) = scan_licenses(documents(spark, [line])).collect()
    assert row.tags == [("MIT", True, True)] * 20_000 + [("GPL-3.0", True, False)]


def test_creative_commons_urls_are_detected_as_notices(spark):
    variants = ["by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"]
    texts = [
        f'<a href="https://creativecommons.org/licenses/{variant}/4.0/">'
        for variant in variants
    ]
    rows = by_id(scan_licenses(documents(spark, texts)))
    expected = [([f"cc-{variant}"], variant == "by") for variant in variants]
    assert [(row.licenses, row.permitted) for row in rows] == expected


def test_explicit_license_overrides_all_rights_reserved(spark):
    copyright_notice = "Copyright 2020 Nobody. All rights reserved."
    grants = [
        "",
        "Redistribution and use in source and binary forms",
        "GNU General Public License",
    ]
    rows = by_id(
        scan_licenses(
            documents(spark, [f"{copyright_notice} {grant}" for grant in grants])
        )
    )
    assert [row.permitted for row in rows] == [False, True, False]


def test_alternate_spellings_of_cc_restrictions_are_not_classified_as_cc_by(spark):
    suffixes = [
        "Share Alike 3.0",
        "NoDerivs 2.0",
        "No Derivative Works",
        "Non-Commercial",
    ]
    texts = [f"Creative Commons Attribution-{suffix}" for suffix in suffixes]
    rows = by_id(scan_licenses(documents(spark, texts)))
    expected = [
        ([f"cc-by-{restriction}"], False) for restriction in ("sa", "nd", "nd", "nc")
    ]
    assert [(row.licenses, row.permitted) for row in rows] == expected


def test_handles_nulls_duplicates_long_texts_extra_columns_and_empty_input(spark):
    rows = [(None, ""), (1, None), *[(2, f"{EDGE_CASE_TEXTS[-1]} CC BY-NC")] * 2]
    docs = add_extra_columns(
        create_documents_df(spark, rows), "score", "licenses", "n_words"
    )
    result_df = scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "notices.word AS words", "score"
    )
    expected = [(None, 0, [], 0), (1, 0, [], 0), *[(2, 30_003, [30_000], 0.8)] * 2]
    assert collect_sorted_tuples(result_df, *result_df.columns) == expected
    assert scan_licenses(docs.limit(0)).collect() == []
