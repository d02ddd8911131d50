"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<job>.sql`` file here is one query over tables registered under their own names
(``access_log``, ``networks``, ...). Shared steps live in ``_<step>.sql`` files and are pulled in
with a ``-- include: <step>`` line.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expand(sql: str) -> str:
    """Replace each ``-- include: <step>`` line of ``sql`` with the shared step's SQL."""
    out = []
    for line in sql.splitlines():
        if line.startswith("-- include: "):
            out.append(load("_" + line.split(": ", 1)[1].strip()))
        else:
            out.append(line)
    return "\n".join(out)


def load(name: str) -> str:
    """SQL of ``name`` with its includes expanded."""
    return expand(_read(name))


def reference_sql() -> dict[str, str]:
    """Every job with reference SQL, by job name."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and not p.name.startswith("_"))
    return {n: load(n) for n in names}
