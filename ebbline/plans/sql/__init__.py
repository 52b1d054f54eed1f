"""Reference DuckDB SQL for the jobs' outputs, written against views named after the input tables.

The statements favour readability over performance and share no code with the jobs. A `${name}` placeholder
expands to the named statement as a subquery: either a job's statement or a shared fragment from `parts`.
"""

from importlib.resources import files
from string import Template


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Render a self-contained SQL statement by recursively expanding its placeholders."""
    sql_dir = files(__name__) if name in names() else files(__name__) / "parts"
    template = Template((sql_dir / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{render_statement(ref)})" for ref in template.get_identifiers()}
    )
