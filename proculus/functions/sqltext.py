"""SQL text for column expressions.

A column expression given as SQL text crosses to the JVM in one call, where
the same expression built from ``Column`` methods costs one call per node;
for wide conform steps that is the difference between milliseconds and
seconds of plan construction.  Helpers here take column names and return text.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL (``a.b`` stays a nested field reference when already quoted by the caller)."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_to_null_sql(expr: str) -> str:
    """``expr`` as given, or NULL when it is empty or only spaces."""
    return f"CASE WHEN trim({expr}) <> '' THEN {expr} END"
