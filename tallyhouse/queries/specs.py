"""Expected query results, defined independently in DuckDB SQL over the input tables."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_spec_names() -> list[str]:
    """List the queries that have a SQL spec, excluding shared fragments prefixed with `_`."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def render_spec_sql(name: str) -> str:
    """Render `sql/<name>.sql`, replacing each `{other}` with that file's SQL as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"({render_spec_sql(match[1])})", template
    )
