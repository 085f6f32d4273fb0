"""Reference SQL that specifies each job's expected output.

A ``.sql`` file next to a job defines its result in DuckDB SQL, without regard for scalability.
The tests run both and compare the results. ``${name}`` includes the SQL file of that name.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\$\{(\w+)\}")


@cache
def spec_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_spec_sql(name: str) -> str:
    """Load a spec as a single self-contained query over the input tables."""
    return expand_includes(spec_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``${name}`` with that file's SQL as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
