"""Brute-force DuckDB SQL that defines the expected results of the corpus queries."""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Load the query ``sql/<name>.sql``, which references the corpus tables by name."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
