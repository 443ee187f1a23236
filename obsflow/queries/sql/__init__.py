"""Reference DuckDB SQL for each query, written for clarity rather than scale.

Statements read the dataset's tables through views of the same names. A ``{{name}}`` placeholder
expands to the contents of ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def load_statement(name: str) -> str:
    template = (
        resources.files(__name__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_statement(f"shared/{match[1]}"), template
    )


def load_statements() -> dict[str, str]:
    filenames = sorted(entry.name for entry in resources.files(__name__).iterdir())
    names = [
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    ]
    return {name: load_statement(name) for name in names}
