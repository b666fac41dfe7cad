"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each query is defined by ``sql/<name>.sql`` in its package, and tests check the Spark job against it.
A ``-- uses: a, b`` line declares dependencies on shared views, which are stored in this directory.
"""

import re
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    """Return the paths of all SQL definition files, keyed by query name."""
    return {path.stem: path for path in sorted(_VIEWS_DIR.parent.glob("*/sql/*.sql"))}


def definition(name: str) -> str:
    """Return a query's reference SQL as a single statement over the input tables."""
    return prepend_views(find_definition_files()[name].read_text(encoding="utf-8"))


def prepend_views(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs."""
    views: dict[str, str] = {}

    def collect_views(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                body = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_views(body)
                views.setdefault(name, body)

    collect_views(statement)
    if not views:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
