"""DuckDB SQL stating what each query returns, over the source tables
registered as views under their own names (``shop_customers``, ...).

These are independent statements of the same results, used by the tests to
check the Spark plans. A file whose first line is ``-- uses: warehouse`` reads
the cleaned tables and the fact from the shared CTEs in
``warehouse_prefix.sql``. Exact two-place rounding is written out as integer
arithmetic: for a count or a two-place decimal ``n`` and a count ``d``,
``(2 * |100 n| + d) // (2 d)`` hundredths, halves away from zero.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "warehouse_prefix")


def load(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    if not body.startswith("-- uses: warehouse"):
        return body
    prefix = (_HERE / "warehouse_prefix.sql").read_text()
    prefix = "\n".join(line for line in prefix.splitlines() if not line.startswith("--"))
    return f"WITH {prefix}\nSELECT * FROM (\n{body}\n) AS result"
