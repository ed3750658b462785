"""Reference SQL of the jobs, for checking them against an independent engine.

Each job whose result SQL can state has a ``sql/<name>.sql`` file holding one
SELECT over the landing tables (``store_orders``, ``online_orders``,
``order_lines``, ``quality_log``, ``load_requests``) and over the results of
other files.  A first-line comment ``-- uses: a, b`` names those files; they
are inlined as common table expressions in dependency order.  The SQL is
written for DuckDB and fixes the default parameters of the jobs (as-of date
2025-06-16, load time 2025-06-17 00:00:00 UTC).

A file may also declare landings as of other dates, ``-- landing: a=2025-04-30``,
and use a file over that landing as ``name@a``: the file and everything it
uses are inlined again with the landing tables restricted to rows landed
before the day after that date, the as-of date replaced by it, and every name
suffixed with ``_a``.
"""

from __future__ import annotations

import datetime as _dt
import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)
_LANDING = re.compile(r"^--\s*landing:\s*(.+)$", re.MULTILINE)
LANDING_TABLES = ("store_orders", "online_orders", "order_lines")
DEFAULT_AS_OF = "2025-06-16"


def _read(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def _uses(text: str) -> list[str]:
    m = _USES.search(text)
    return [u.strip() for u in m.group(1).split(",")] if m else []


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _landings(text: str) -> dict[str, str]:
    m = _LANDING.search(text)
    if not m:
        return {}
    pairs = (item.split("=") for item in m.group(1).split(","))
    return {k.strip(): v.strip() for k, v in pairs}


def _rename(body: str, names: list[str], suffix: str, as_of: str) -> str:
    for n in sorted(names, key=len, reverse=True):
        body = re.sub(rf"\b{n}\b", f"{n}_{suffix}", body)
    return body.replace(f"DATE '{DEFAULT_AS_OF}'", f"DATE '{as_of}'")


def reference_sql(name: str) -> str | None:
    """The SQL of job ``name`` with its dependencies inlined, or None."""
    text = _read(name)
    if text is None:
        return None
    landings = _landings(text)
    order: list[tuple[str, str | None]] = []

    def visit(n: str, suffix: str | None, stack: tuple[str, ...] = ()) -> None:
        if (n, suffix) in order:
            return
        if n in stack:
            raise ValueError(f"cyclic SQL dependency at {n}")
        body = _read(n)
        if body is None:
            raise FileNotFoundError(f"missing reference SQL {n}")
        for dep in _uses(body):
            visit(dep, suffix, stack + (n,))
        order.append((n, suffix))

    for dep in _uses(text):
        base, _, suffix = dep.partition("@")
        visit(base, suffix or None)
    main = _strip_comments(text)
    for suffix in landings:
        main = re.sub(rf"\b(\w+)@{suffix}\b", rf"\1_{suffix}", main)
    ctes = []
    if "-- tables: checked" in text:
        ctes += [f"{t} AS (SELECT * FROM checked_{t})" for t in LANDING_TABLES]
    for suffix, day in landings.items():
        next_day = _dt.date.fromisoformat(day) + _dt.timedelta(days=1)
        limit = f"TIMESTAMPTZ '{next_day.isoformat()} 00:00:00+00'"
        for t in LANDING_TABLES:
            ctes.append(f"{t}_{suffix} AS (SELECT * FROM {t} WHERE landed_at < {limit})")
    for n, suffix in order:
        body = _strip_comments(_read(n))
        if suffix is None:
            ctes.append(f"{n} AS (\n{body}\n)")
        else:
            deps = [d for d, _ in order] + list(LANDING_TABLES)
            ctes.append(f"{n}_{suffix} AS (\n{_rename(body, deps, suffix, landings[suffix])}\n)")
    if not ctes:
        return main
    joined = ",\n".join(ctes)
    if main.upper().startswith("WITH "):
        return f"WITH {joined},\n{main[5:]}"
    return f"WITH {joined}\n{main}"
