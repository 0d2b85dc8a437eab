"""DuckDB SQL reference implementations of the named queries, used in tests to verify Spark's results.

Each file is named after its query and runs against views named after the input tables. It can use the CTEs
in ``shared.sql`` and the ``hash_key(...)`` macro, whose argument must not contain parentheses.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)
_SHARED = "shared"
_HASH_KEY = r"(('0x' || md5(\1)[1:10])::BIGINT::HUGEINT * 1099511627776 + ('0x' || md5(\1)[11:20])::BIGINT)::VARCHAR"


def _text(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    stems = {
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    }
    return sorted(stems - {_SHARED})


def with_shared_ctes(query: str) -> str:
    """Combine the shared CTEs and ``query`` into one statement, expanding ``hash_key`` macros."""
    return re.sub(
        r"hash_key\(([^()]+)\)",
        _HASH_KEY,
        f"{_text(_SHARED)}\nSELECT * FROM (\n{query}\n)",
    )


def load_query_sql(name: str) -> str:
    """Return the executable SQL for a named query."""
    return with_shared_ctes(_text(name))
