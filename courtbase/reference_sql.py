"""Reference SQL statements that state what a job returns, for testing it.

Each ``<name>.sql`` file beside a job's code is an independent statement of
that job's result in plain SQL over the source tables, registered as views
under their table names (``games``, ``box_players``, ...). Tests run the
statement on DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Every reference statement in the package, by job name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def statement(name: str) -> str:
    return statements()[name]
