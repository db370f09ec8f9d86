"""Loads the DuckDB reference SQL that defines each query's expected output.

Each statement is stored in a ``.sql`` file next to its query. ``${name}`` expands to the statement in ``name.sql``.
"""

from pathlib import Path
from string import Template

SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and recursively expand its placeholders."""
    template = Template(SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dependency: load_sql(dependency) for dependency in template.get_identifiers()}
    )
