"""Jobs: each takes a SparkSession and a data folder and returns a DataFrame.

Some jobs have a check query in DuckDB SQL beside their code (``<name>.sql``);
``check_sql(name)`` returns it with shared parts filled in.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str:
    """The DuckDB check query for job ``name``, over tables registered as views."""
    text = (_HERE / f"{name}.sql").read_text()
    for part in ("shopping_common", "trips_common", "wide_common"):
        common = (_HERE / f"{part}.sql").read_text()
        common = "\n".join(l for l in common.splitlines() if not l.startswith("--"))
        text = text.replace("{" + part + "}", common)
    return text


def check_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.endswith("_common"))
