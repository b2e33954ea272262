"""DuckDB statements that compute what the jobs compute, written independently as a check on them.

A job's statement is ``sql/<job>.sql`` in the job's package. It reads the input tables as views under
their own names, and may use the cleaned tables that ``plans/cleaned_tables.sql`` defines.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_crosscheck_sql() -> dict[str, str]:
    """A complete statement for each job that has one, by the job's name."""
    files = sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))
    return {
        file.stem: prepend_cleaned_table_ctes(file.read_text(encoding="utf-8"))
        for file in files
    }


def prepend_cleaned_table_ctes(query: str) -> str:
    """Put the definitions of the cleaned tables in front of a query."""
    definitions = (_PACKAGE_DIR / "plans" / "cleaned_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{query}\n)"
