"""DuckDB SQL stating the expected result of the jobs whose result SQL can state.

Each ``sql/<job>.sql`` file computes, over the landed tables registered as
views under their own names, exactly what the job of that name returns.  The
tests run both and compare; the SQL is a specification, never an execution
path of the library.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every ``.sql`` file shipped beside the jobs."""
    folder = resources.files("channelscope.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
