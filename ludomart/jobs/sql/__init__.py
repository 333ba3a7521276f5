"""Independent reference implementations of the jobs, in plain DuckDB SQL over the input tables.

In a statement, `$name` expands to the statement in `name.sql` as a subquery. Load times and
hashed keys are omitted because SQL cannot reproduce them. Tests compare job output with these.
"""

from functools import cache
from importlib.resources import files
from string import Template


@cache
def statement(name: str) -> str:
    """Return the SQL in `name.sql`, with its subquery placeholders expanded recursively."""
    template = Template(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {ref: f"(\n{statement(ref)})" for ref in template.get_identifiers()}
    )
