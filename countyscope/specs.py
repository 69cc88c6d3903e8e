"""Reference SQL specs for the job outputs, in the DuckDB dialect.

Each package keeps its specs in its ``sql`` folder, one file per job. They define the expected
results as simply as possible, ignoring scale, and the tests compare the Spark jobs against them. A
spec reads the input tables by name and declares the specs it depends on with ``-- uses: a, b``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_spec_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def _read_spec(name: str) -> str:
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_spec(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(spec for dep in direct_deps for spec in _resolve_dependencies(dep)),
                name,
            ]
        )
    )


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for the spec ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{spec} AS MATERIALIZED (\n{_read_spec(spec)})"
        for spec in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
