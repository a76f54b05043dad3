"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in each package's ``sql`` directory. They favour obvious correctness over performance, and
the tests compare the Spark jobs against them. They expect each snapshot table as a view of the same name.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

# Shared SQL fragments, keyed by ``$placeholder`` name.
_SHARED_SQL = {
    "parsed_lines": ("sources", "parsed_lines"),
    "text_sentiment": ("operators", "text_sentiment"),
    "text_theme": ("operators", "text_theme"),
    "curation": ("operators", "curation_steps"),
    "marts": ("operators", "mart_tables"),
    "totals": ("plans", "mart_totals"),
    "merge": ("plans", "merge_steps"),
}


def has_statement(package: str, name: str) -> bool:
    """Return whether the query has a reference SQL statement. Estimates and models have none."""
    return _location(package, name).is_file()


def statement(package: str, name: str) -> str:
    """Load the SQL statement for a package's query, with placeholders expanded."""
    return complete(_location(package, name).read_text(encoding="utf-8"))


def complete(sql: str) -> str:
    """Replace each placeholder with its shared SQL fragment."""
    return re.sub(
        r"\$([a-z_]+)", lambda placeholder: statement(*_SHARED_SQL[placeholder[1]]), sql
    )


def _location(package: str, name: str) -> Traversable:
    return files(f"starsift.{package}").joinpath(f"sql/{name}.sql")
