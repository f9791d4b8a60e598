"""Reference SQL for queries whose result plain SQL can state exactly.

Each ``<query>.sql`` file in this folder is DuckDB SQL over the input tables
registered as views under their own names.  Tests run it beside the Spark
job and compare the two results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one entry per ``.sql`` file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
