"""SQL statements of expected query results, kept beside the plans.

Each ``*.sql`` file under ``fareline/plans/sql`` states, in plain SQL over the
raw tables (registered as views under their table names), what the query of
the same name returns. A statement may use another one as a relation by
writing ``{{name}}``; it is expanded to ``(<that statement>)``. Files whose
name starts with ``_`` are such shared relations only.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)\s*\}\}")


def _raw_statements() -> dict[str, str]:
    folder = resources.files("fareline.plans").joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8").strip().rstrip(";")
    return out


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"circular SQL include: {' -> '.join(seen + (name,))}")
    text = raw[name]
    return _INCLUDE.sub(lambda m: "(" + _expand(m.group(1), raw, seen + (name,)) + ")", text)


def oracle_queries() -> dict[str, str]:
    """Query name -> expanded SQL text, one per public ``.sql`` file."""
    raw = _raw_statements()
    return {name: _expand(name, raw) for name in sorted(raw) if not name.startswith("_")}
