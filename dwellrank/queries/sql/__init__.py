"""What the queries return, stated independently in plain DuckDB SQL. The tests compare the two.

A file reads the six source tables by name. If it starts with ``-- uses: a, b``, it also reads the results
of those other files as tables.
"""

from __future__ import annotations

from importlib import resources

_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    files = (file.name for file in resources.files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in files if name.endswith(".sql"))


def statement(name: str) -> str:
    """One self-contained statement for a file, with everything that it uses as common table expressions."""
    bodies: dict[str, str] = {}

    def include(part: str) -> None:
        text = (
            resources.files(__name__)
            .joinpath(f"{part}.sql")
            .read_text(encoding="utf-8")
        )
        if text.startswith(_USES_PREFIX):
            for used in text.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
                include(used.strip())
        bodies.setdefault(part, text)

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{part} AS (\n{text})" for part, text in bodies.items())
        + f"\nSELECT * FROM {name}"
    )
