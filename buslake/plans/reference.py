"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``sql/<name>.sql`` file computes the report of the same name over the
source tables registered as views under their own names. A ``{other}`` token
stands for the SQL of another file, so shared steps are written once; files
whose name starts with ``_`` hold such shared steps only.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_TOKEN = re.compile(r"\{([a-z_]+)\}")


@cache
def sql(name: str) -> str:
    """The SQL of ``name`` with every ``{other}`` token expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _TOKEN.sub(lambda m: sql(m.group(1)), body).strip()


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
