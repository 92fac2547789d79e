"""Reference DuckDB SQL for each exact query, written independently of the Spark code to serve as a test oracle.

Statements live in each package's ``sql`` directory and read the feeds as tables named ``erp_<name>``. They can select
from each other by file name and from ``current_<entity>``, and use macros such as ``@time(column)`` and
``@money(column)`` to cast string columns to typed values.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from tillhouse.sources.entities import ENTITIES

CURRENT_RECORDS = """
SELECT DISTINCT ON (id) * FROM erp_{entity} ORDER BY id, @time(updated_at) DESC NULLS LAST, record_no DESC
"""

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"

# Maps each column kind to (validation regex, cast expression). TEXT is a placeholder for the space-trimmed string.
TYPED_VALUES = {
    "time": (
        rf"{_DATE_PATTERN}[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?",
        r"""CASE WHEN TEXT NOT LIKE '0000%' THEN try_cast(regexp_extract(TEXT, '^.{19}(\.\d+)?') AS TIMESTAMP)
            - to_minutes(CASE WHEN TEXT[-6] IN ('+', '-')
                THEN (TEXT[-6] || '1')::INT * (60 * TEXT[-5:-4]::INT + TEXT[-2:]::INT) ELSE 0 END) END""",
    ),
    "date": (
        _DATE_PATTERN,
        "CASE WHEN TEXT NOT LIKE '0000%' THEN try_cast(TEXT AS DATE) END",
    ),
    "money": (r"[+-]?\d+(\.\d+)?", "try_cast(TEXT AS DECIMAL(12,2))"),
    "percent": (r"[+-]?\d+(\.\d+)?", "try_cast(TEXT AS DECIMAL(5,2))"),
    "count": (r"[+-]?\d+", "try_cast(TEXT AS INTEGER)"),
    "flag": (
        "(?i)true|t|yes|y|1|false|f|no|n|0",
        "lower(TEXT) IN ('true', 't', 'yes', 'y', '1')",
    ),
}


def _expand_cast_macro(call: re.Match) -> str:
    regex, expr = TYPED_VALUES[call[1]]
    return f"(CASE WHEN regexp_full_match(TEXT, '{regex}') THEN {expr} END)".replace(
        "TEXT", f"trim({call[2]}, ' ')"
    )


@cache
def _load_definitions() -> dict[str, str]:
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
    templates |= {
        f"current_{entity}": CURRENT_RECORDS.format(entity=entity)
        for entity in ENTITIES
    }
    return {
        name: re.sub(r"@(\w+)\(([\w.]+)\)", _expand_cast_macro, sql).strip()
        for name, sql in templates.items()
    }


def names() -> set[str]:
    """Return the names of all defined SQL statements."""
    return set(_load_definitions())


def statement(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build the named query with dependencies inlined as CTEs. ``existing_tables`` are read from the connection."""
    definitions = _load_definitions()
    dependencies = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        references = re.findall(r"(?:FROM|JOIN) (\w+)", definitions[cte])
        dependencies[cte] = [
            ref
            for ref in references
            if ref in definitions and ref not in existing_tables
        ]
        pending += [ref for ref in dependencies[cte] if ref not in dependencies]
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
