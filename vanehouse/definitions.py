"""Reference SQL definitions of the queries, in the DuckDB dialect.

The definitions are stored in each package's ``sql`` directory. They favor readability and omit the
Spark jobs' scalability optimizations, so they validate those jobs independently on small datasets.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    """Check whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a SQL definition, recursively inlining each ``${other}`` reference as a subquery."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
