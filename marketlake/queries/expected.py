"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

``sql/<query>.sql`` reads the input tables as views of the same name. The ``@name`` macro expands
to the subquery in ``sql/shared/<name>.sql``, and macros such as ``@day(x)`` expand to the strict
type conversions below.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_CONVERSION_MACROS = {
    "integer": r"CASE WHEN regexp_full_match(?1, '-?\d+') THEN try_cast(?1 AS BIGINT) END",
    "double": (
        r"CASE WHEN regexp_full_match(?1, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') "
        "AND isfinite(try_cast(?1 AS DOUBLE)) THEN try_cast(?1 AS DOUBLE) END"
    ),
    "day": (
        r"CASE WHEN regexp_full_match(?1, '\d{4}-\d\d-\d\d') AND ?1 >= '0001' "
        "THEN try_cast(?1 AS DATE) END"
    ),
}


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (file.name for file in _SQL_DIR.iterdir() if file.is_file())
    return sorted(name.removesuffix(".sql") for name in names)


def load_expected_sql(query: str) -> str:
    return expand_sql_macros((_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8"))


def expand_sql_macros(sql: str) -> str:
    """Expand the type conversion and shared subquery macros in ``sql``."""

    def expand_macro(match: re.Match) -> str:
        name, argument = match.groups()
        if argument:
            return _CONVERSION_MACROS[name].replace("?1", argument)
        return f"(\n{load_expected_sql(f'shared/{name}')})"

    return re.sub(r"@(\w+)(\([^()]*\))?", expand_macro, sql)
