"""DuckDB SQL for reports whose result plain SQL can state, used as an
independent check. Each statement lives in a ``.sql`` file beside the module
that computes the report, named after the report, and reads the raw tables
under their own names."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("operators/*.sql"))}


ORACLE_SQL: dict[str, str] = _load()
