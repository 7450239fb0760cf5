"""Reference SQL (DuckDB dialect) stating the results of some queries independently.

Each ``sql/<name>.sql`` file computes one query's result from the base tables
with DuckDB's own JSON functions; the tests compare the Spark query with it.
Files starting with ``_`` are shared preambles.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, one per ``sql/<name>.sql`` file."""
    events = (SQL_DIR / "_change_events.sql").read_text()
    field_changes = (SQL_DIR / "_field_changes.sql").read_text().replace("{change_events}", events)
    customer_effects = (SQL_DIR / "_customer_effects.sql").read_text().replace("{change_events}", events)
    inserts = (SQL_DIR / "_inserts.sql").read_text().replace("{change_events}", events)
    decoded = (SQL_DIR / "_decoded_events.sql").read_text().replace("{change_events}", events)
    order_effects = (SQL_DIR / "_order_effects.sql").read_text().replace("{change_events}", events)
    lineage = (SQL_DIR / "key_lineage.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        sql = (path.read_text().replace("{field_changes}", field_changes)
               .replace("{customer_effects}", customer_effects).replace("{inserts}", inserts)
               .replace("{decoded_events}", decoded).replace("{order_effects}", order_effects)
               .replace("{key_lineage}", lineage)
               .replace("{change_events}", events))
        out[path.stem] = sql
    return out
