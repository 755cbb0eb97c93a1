"""DuckDB SQL reference implementations of the named queries, used to validate their results independently.

SQL files can include one another: ``{{a}}`` expands to ``a.sql`` as a subquery, and ``{{a | b}}`` expands to ``b.sql``
with ``a`` substituted for ``$input``. A name with no matching file refers to a table or common table expression.
"""

import re
from importlib import resources


def render_sql(name: str) -> str:
    """Render the full SQL for the query ``name``. The SQL expects views named after the input tables."""
    return re.sub(
        r"\{\{(.+?)\}\}",
        _render_subquery,
        _get_sql_file(name).read_text("utf-8").strip(),
        flags=re.DOTALL,
    )


def _get_sql_file(name: str):
    return resources.files(__package__).joinpath(f"{name}.sql")


def _render_subquery(use: re.Match) -> str:
    source, *steps = (name.strip() for name in use[1].split("|"))
    relation = (
        f"(\n{render_sql(source)}\n)" if _get_sql_file(source).is_file() else source
    )
    for step in steps:
        relation = f"(\n{render_sql(step).replace('$input', relation)}\n)"
    return relation
