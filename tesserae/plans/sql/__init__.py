"""Plain SQL statements of what the queries compute, for checking them with DuckDB.

Each ``<name>.sql`` reads the input tables as views named after them
(``alignments``, ``gem_spots``, ...).  A statement may include another as a
sub-query with ``{{other_name}}``; :func:`load` expands these.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def load(name: str) -> str:
    """The statement ``name`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)).strip().rstrip(";"), text).strip().rstrip(";")


def names() -> list[str]:
    """Queries that have a statement here."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
