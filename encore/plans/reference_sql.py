"""Reference SQL of the jobs, to check them against an independent engine.

Each ``<name>.sql`` file beside this module states in DuckDB SQL what one
result holds, over the input tables registered as views under their own
names. A file may name shared relations it reads in a ``-- needs: a, b``
line; they are the results of other files and are prepended as a WITH
clause in dependency order. Results with no fixed value (learned labels
aside from the built-in lexical rule, approximate medians, multi-group
playlists) have no file.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


@cache
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            needs += [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return tuple(needs), "\n".join(body).strip()


def _order(name: str, seen: dict[str, None]) -> None:
    for dep in _source(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen[dep] = None


def reference_sql(name: str) -> str:
    """The self-contained SQL text of result ``name``."""
    deps: dict[str, None] = {}
    _order(name, deps)
    body = _source(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_source(dep)[1]}\n)" for dep in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
