"""Reference SQL for DuckDB, one file per query, kept beside the jobs they restate.

Each file states in plain SQL what a job returns, over the landed tables
registered as views under their own names.  A file that starts with
``-- include: star`` continues the common table expressions of ``_star.sql``
(the staged feeds, the five dimensions and the fact).  Tests run both and
compare.
"""

from __future__ import annotations

from importlib import resources

INCLUDE_STAR = "-- include: star"


def reference_sql() -> dict[str, str]:
    folder = resources.files("contrail.plans") / "sql"
    star = (folder / "_star.sql").read_text()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        text = entry.read_text()
        if text.startswith(INCLUDE_STAR):
            text = star + text[len(INCLUDE_STAR) :]
        out[name[: -len(".sql")]] = text
    return out
