"""Reference SQL definitions for validating Spark job output on sample data.

The queries use the DuckDB dialect, run against the archive tables and favour readability over
scalability. Each is named after its job and stored in the `sql` directory next to it. A
`-- uses: a, b` line declares dependencies on other definitions, which are included as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definitions(package: str) -> list[str]:
    """Return the names of the SQL definitions in a subpackage, such as "reports"."""
    return sorted(path.stem for path in (_PACKAGE_DIR / package / "sql").glob("*.sql"))


def load_definition(name: str) -> str:
    """Return a runnable query for a definition, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        (path,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
