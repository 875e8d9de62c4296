"""Reference SQL, in the DuckDB dialect, that defines the expected results of the exact queries.

Statements live in a ``sql`` folder next to the code they describe and favour clarity over speed; tests
compare each query with its reference SQL. A ``$name`` placeholder expands to the statement of that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load the statements in the library and ``extra_folders``, keyed by name, with placeholders expanded."""
    folders = (Path(__file__).parent, *extra_folders)
    files = {file.stem: file for folder in folders for file in folder.rglob("*.sql")}

    def render_sql(name: str) -> str:
        template = Template(files[name].read_text(encoding="utf-8"))
        return template.safe_substitute(
            {ref: render_sql(ref) for ref in template.get_identifiers()}
        )

    return {name: render_sql(name) for name in files}
