"""Reference SQL statements that define each query's result, stored in each package's ``sql`` directory.

They run on DuckDB against the input tables and are written for simplicity, not scale. The tests
compare every Spark job with its reference statement. A file can declare dependencies on other
statements in its first line: ``-- uses: a, b``.
"""

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_statement_files(search_dirs: Iterable[Path] = ()) -> dict[str, Path]:
    """Map statement names to SQL files in this library and in the packages under ``search_dirs``."""
    return {
        file.stem: file
        for root in (Path(__file__).parent, *search_dirs)
        for file in root.glob("*/sql/*.sql")
    }


def build_statement(name: str, search_dirs: Iterable[Path] = ()) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as preceding CTEs."""
    files = find_statement_files(search_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
