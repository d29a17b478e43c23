"""The corpus queries restated in plain DuckDB SQL, as far as SQL can state them.

These statements are written for clarity, not for scale. The tests compare the queries with them.
"""

from importlib import resources


def load_corpus_sql(name: str) -> str:
    return (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
