"""What the entry points compute, stated a second time in plain DuckDB SQL. Tests compare the two.

The statements favour the obvious method over the fast one: they form all pairs, recurse row by row and rebuild each
serving frame from scratch. Each file is one ``SELECT`` over the raw tables and over the files named on its
``-- uses:`` line. An entry ``name=file`` there supplies ``file`` wherever a shared step asks for ``name``. In the text,
``{file as of 2025-06-23}`` stands for that file's whole statement with another forecast day.
"""

import re
from datetime import date
from importlib.resources import files

from dawncast.market import DEFAULT_AS_OF


def build_statement(name: str, as_of: date | str = DEFAULT_AS_OF) -> str:
    """The named file as a complete statement, with everything that it uses as common table expressions."""
    supplied: dict[str, str] = {}
    bodies: dict[str, str] = {}

    def include(step: str) -> None:
        text = (
            files(__name__)
            .joinpath(f"{supplied.get(step, step)}.sql")
            .read_text(encoding="utf-8")
        )
        uses = [
            entry.split("=")
            for line in re.findall(r"^-- uses: (.+)$", text, re.M)
            for entry in line.split(", ")
        ]
        for entry in uses:
            supplied.setdefault(entry[0], entry[-1])
        for used, *_ in uses:
            if used not in bodies:
                include(used)
        text = text.replace(f"DATE '{DEFAULT_AS_OF}'", f"DATE '{as_of}'")
        bodies[step] = re.sub(
            r"\{(\w+) as of ([\d-]+)\}",
            lambda found: f"({build_statement(*found.groups())})",
            text,
        )

    include(name)
    steps = ",\n".join(
        f"{step} AS MATERIALIZED (\n{body})" for step, body in bodies.items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"
