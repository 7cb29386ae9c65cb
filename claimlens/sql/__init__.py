"""Reference SQL (DuckDB dialect) stating what some queries return.

``loaded_claims.sql`` derives the loaded fact and dimensions from the six
source tables as views; each ``<query>.sql`` is one SELECT over them.  Tests
run both the Spark query and this SQL over the same files and compare.
"""

from __future__ import annotations

from importlib import resources


# Queries whose SQL states only some of the result columns (the rest are open).
PARTIAL = {"quarantine_claims": ("claim_id", "rejection_reason")}


def read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "loaded_claims.sql"
    )


def statement(name: str) -> str:
    """A single statement: the shared derivations as CTEs, then the query."""
    body = read(name)
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).lstrip()
    if text[:4].upper() == "WITH":
        text = "," + text[4:]
    elif not text.startswith(","):
        text = text
    return read("loaded_claims").rstrip().rstrip(";") + "\n" + text
