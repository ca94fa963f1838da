"""SQL statements of what the lake's queries return, for DuckDB.

``lake_views.sql`` states the shared layers (null tokens, silver, parsed
responses, latest metrics, enrichment, star schema) as one WITH clause;
each ``<query>.sql`` is the final SELECT of one query over those views.
The landing tables must be registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    prefix = (_HERE / "lake_views.sql").read_text()
    out = {}
    for f in sorted(_HERE.glob("*.sql")):
        if f.stem == "lake_views":
            continue
        out[f.stem] = prefix + "\n" + f.read_text()
    return out
