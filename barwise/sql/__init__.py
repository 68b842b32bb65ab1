"""Reference SQL (DuckDB dialect) stating what queries return.

One file per query, named after it, over views named like the landed
tables (``watchlist``, ``deliveries``, ``vendor_bars``, ``csv_lines``). The
instants and windows are the defaults of ``barwise.jobs``. Shared steps live
in files starting with an underscore and are spliced in where a file says
``{{name}}``. Tests run each query and its SQL on the same tables and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str) -> str:
    while True:
        m = _INCLUDE.search(text)
        if not m:
            return text
        part = (HERE / f"_{m.group(1)}.sql").read_text().strip()
        text = text[:m.start()] + part + text[m.end():]


def reference_sql(name: str) -> str:
    return _expand((HERE / f"{name}.sql").read_text())


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("[!_]*.sql"))}
