"""Load the reference SQL definitions stored alongside the jobs.

Each defines a job's expected result in DuckDB SQL and is not optimized for scale. They document the jobs, and the
tests validate job output against them.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load `<name>.sql`, recursively replacing each `${other}` include with the definition of that name."""
    statement = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{load_definition(match[1])}", statement
    )
