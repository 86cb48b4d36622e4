"""Plain-SQL statements of what some queries return, used to test them.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their own names.  A file whose first line
is ``-- uses: a, b`` may read the results of statements ``a`` and ``b`` as
if they were tables; they are prepended as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$")


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def sql_statement(name: str) -> str:
    body = _text(name)
    first = body.splitlines()[0] if body else ""
    m = _USES.match(first)
    if not m:
        return body
    names = [n.strip() for n in m.group(1).split(",") if n.strip()]
    ctes = ",\n".join(f"{n} AS (\n{sql_statement(n)}\n)" for n in names)
    rest = body.split("\n", 1)[1].lstrip()
    if rest[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
