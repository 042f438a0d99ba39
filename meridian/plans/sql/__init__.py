"""DuckDB SQL stating what some jobs return, over the same tables registered
as views under their names. Each ``<job>.sql`` file here is the expected
result of the job of that name; tests compare the Spark job with it."""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
