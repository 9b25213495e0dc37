"""SQL string literal helpers. Parsing one expression is much faster than building many Columns."""

from collections.abc import Iterable


def text_literal(text: str) -> str:
    """Return a SQL expression for the string, hex-encoded so that it needs no escaping."""
    return f"string(X'{text.encode().hex()}')"


def sql_in_predicate(column: str, values: Iterable[str]) -> str:
    """Return a SQL ``IN`` predicate on the column that can be pushed down to scans."""
    literals = ", ".join(map(text_literal, sorted(values)))
    return f"{column} IN ({literals})" if literals else "false"
