"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes one job's result in DuckDB's dialect over
views named after the stored tables (``price_paid`` and so on). The files
refer to ``staged_sales``, ``valid_sales`` and, where a header line
``-- uses: a, b`` says so, to other jobs' queries by name; ``reference_sql``
assembles them into one statement. The district statements read the stored
``district_features`` mart as a further view. The test suite runs these
statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from pricepulse.functions.text import WHITESPACE

SQL_DIR = Path(__file__).with_name("sql")
_BASE = ("staged_sales", "valid_sales")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)

# Stored marts that statements read like the raw tables.
STORED = {"district_features"}


def _ws_literal() -> str:
    """The white-space set as a DuckDB string expression of chr() codes."""
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _body(name: str, params: dict) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";").format(ws=_ws_literal(), **params)


def _deps(name: str) -> list[str]:
    found = _USES.search(_text(name))
    names = [d.strip() for d in found.group(1).split(",")] if found else []
    return [name for name in names if name not in STORED]


def reads_stored_mart(name: str) -> bool:
    """Whether the job's statement needs the ``district_features`` view."""
    chain: list[str] = []
    _ordered(name, chain)
    return any(mart in _text(part) for part in chain for mart in STORED)


def _ordered(name: str, seen: list[str]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)


def available() -> list[str]:
    """Names of all jobs with a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _BASE)


def reference_sql(name: str, **params) -> str:
    """One DuckDB statement computing job ``name`` from the raw tables."""
    chain: list[str] = []
    _ordered(name, chain)
    ctes = [f"{base} AS (\n{_body(base, params)}\n)" for base in _BASE]
    ctes += [f"{dep} AS (\n{_body(dep, params)}\n)" for dep in chain[:-1]]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_body(name, params)}\n)"
