"""Render values as SQL literals."""

import re
from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote text as a SQL literal, Unicode-escaping special characters to prevent variable substitution."""
    return (
        "'"
        + re.sub(r"[^\w .,:/@=-]", lambda match: f"\\U{ord(match[0]):08X}", text)
        + "'"
    )


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over strings. Unlike ``isin``, it needs one JVM call rather than one per value."""
    in_list = ", ".join(map(literal, sorted(set(values))))
    return f"{expr} IN ({in_list})" if in_list else "false"
