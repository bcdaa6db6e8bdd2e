"""Quoting helpers for building Spark SQL expression strings."""

from collections.abc import Mapping


def quote_text(value: str) -> str:
    """Return an escaped SQL string literal that parses back to exactly ``value``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    # Spark substitutes ${...} variables before parsing, even inside a literal.
    return "'" + escaped.replace("${", "$\\u007B") + "'"


def quote_name(name: str) -> str:
    """Quote a column, table or namespace name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def switch(variable: str, branches: Mapping[str, str]) -> str:
    """Build SQL that evaluates only the branch whose key equals the string in ``variable``.

    The variable must equal one of the keys. Unlike CASE, which scans the keys linearly, the nested
    IFs perform a binary search, keeping per-row cost low even with thousands of branches.
    """

    def build_tree(keys: list[str]) -> str:
        if len(keys) == 1:
            return branches[keys[0]]
        lower = keys[: len(keys) // 2]
        upper = keys[len(keys) // 2 :]
        return f"IF({variable} < {quote_text(upper[0])}, {build_tree(lower)}, {build_tree(upper)})"

    return build_tree(sorted(branches))
