"""Synthetic corpora and helpers for the corpus operator tests."""

import random

from nearframe.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " One ",
    "no\N{NO-BREAK SPACE}break \x1c\x85 \x00 \N{KELVIN SIGN}İß 😀 é\n\nend\r\n",
    "x" * 70_000,
    " ".join(f"w{n}" for n in range(30_000)),
]


def generate_text(seed, words=60):
    """Generate sentences of random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "ve", "zu"]
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(word + "." * (n % 9 == 8) for n, word in enumerate(generated_words))


def create_documents_df(spark, rows):
    """Create a documents DataFrame from tuples of values for the schema's leading columns."""
    column_names = [column.split()[0] for column in DOCUMENTS_SCHEMA.split(",")]
    return create_local_df(
        spark, [dict(zip(column_names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def documents(spark, texts):
    """Create documents from texts, with sequential ids from 0 and all other columns null."""
    return create_documents_df(spark, list(enumerate(texts)))


def add_extra_columns(docs, *names):
    """Add the given columns, plus others whose names may collide or require quoting."""
    extra_columns = [
        *names,
        "count",
        "a.b",
        "Odd Name",
        "col",
        "_computed",
        "_FIRST",
        "_listed",
    ]
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def by_id(df):
    """Collect the rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
