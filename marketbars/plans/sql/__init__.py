"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the landed tables as views named after them and
computes the job's result in plain SQL. The test suite runs both and compares.
Shared steps live in ``_<step>.sql`` fragments, pulled in by a line
``-- @include _<step>``.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def load(name: str) -> str:
    """The reference SQL of one job, with its fragments included."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("-- @include "):
            out.append(load(stripped.removeprefix("-- @include ").strip()).rstrip())
        else:
            out.append(line)
    return "\n".join(out) + "\n"
