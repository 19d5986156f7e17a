"""DuckDB SQL stating what the batch queries return, used to test them.

Each ``<name>.sql`` holds one query over views named like the input tables;
``{archive_readings}`` and the other placeholders stand for shared
common-table expressions kept in their own files.
"""

from __future__ import annotations

from importlib import resources

FRAGMENTS = ("archive_readings", "cleaned_means", "pooled_profiles")


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in FRAGMENTS)


def load(name: str) -> str:
    """The complete SQL of query ``name`` with its shared fragments filled in."""
    sql = _text(name)
    for frag in FRAGMENTS:
        token = "{" + frag + "}"
        if token in sql:
            sql = sql.replace(token, _text(frag).strip())
    return sql
