"""Named jobs over the stored tables: each takes a session and a table folder.

Some jobs have a plain SQL statement of what they return, kept as a ``.sql``
file beside this module; ``expected_sql(name)`` reads it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_expected_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
