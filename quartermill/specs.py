"""DuckDB reference queries that define each job's expected output for the tests.

Each query is a ``.sql`` file next to its job. A ``${name}`` placeholder expands to the query in
``name.sql``, so shared steps are defined only once.
"""

from pathlib import Path
from string import Template


def load_specs(*extra_dirs: Path) -> dict[str, str]:
    """Load the fully expanded queries from the package and ``extra_dirs``, keyed by name."""
    templates = {
        path.stem: Template(path.read_text(encoding="utf-8"))
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }

    def expand(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {ref: expand(ref) for ref in template.get_identifiers()}
        )

    return {name: expand(name) for name in templates}
