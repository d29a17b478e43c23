"""Reference implementations of the named queries in plain DuckDB SQL, over the same tables.

These statements are written for clarity, not for scale: they define each query's expected output,
and the tests compare the two. `{{name}}` inlines another file's statement as a subquery.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    template = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)


def has_sql_file(name: str) -> bool:
    return (resources.files(__name__) / f"{name}.sql").is_file()
