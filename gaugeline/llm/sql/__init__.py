"""What some corpus queries return, stated a second time in plain SQL for DuckDB. The tests compare the two."""

from pathlib import Path


def get_statement(name: str) -> str:
    """The statement for the query of that name."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
