"""DuckDB statements of what some jobs return, used as independent tests.

Each statement reads the stored tables as views named after them. Shared
steps (decoding the topic, cleaning it, parsing the log) live in their own
SQL files and are prefixed as common table expressions where a statement
names them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

# Shared steps, in dependency order: each may read the ones before it.
_SHARED = ("decoded_messages", "clean_observations",)


@cache
def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full DuckDB statement for ``name``, with the shared steps it reads."""
    body = _text(name)
    needed = []
    for shared in _SHARED:
        if shared == name:
            break
        needed.append(shared)
    ctes = [f"{s} AS (\n{_text(s)}\n)" for s in needed]
    lines = [ln for ln in body.splitlines() if not ln.startswith("--")]
    body = "\n".join(lines).strip()
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


ORACLES: dict[str, str] = {
    p.stem: statement(p.stem) for p in sorted(_SQL_DIR.glob("*.sql")) if p.stem != "decoded_messages"
}
