"""Format identifiers and literals for Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def texts(values: Iterable[str]) -> str:
    return ", ".join(map(text, values))


def double(value: float | None) -> str:
    """Return a full-precision double literal; a bare `6.2` would be parsed as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def to_double_array(columns: Iterable[str]) -> str:
    """Combine the columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(column)})' for column in columns)})"


def inline_rows(rows: Iterable[Mapping[str, object]]) -> str:
    """Build a generator that explodes each input row into one row per mapping of column name to expression."""
    structs = (
        ", ".join(f"{text(name)}, {value}" for name, value in row.items())
        for row in rows
    )
    return (
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))"
    )
