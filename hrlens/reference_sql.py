"""Plain-SQL statements of what some jobs return, used to cross-check them.

Each statement lives in a ``sql/<job>.sql`` file beside the job's code and reads
the HR tables (or the staff extract) as views under their own names. They are
written for a single-node SQL engine and compute results by brute force, so they
serve as an independent statement of each job's expected output.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("hrlens.operators", "hrlens.sources", "hrlens.plans")


_INCLUDE = re.compile(r"@report\((\w+)\)")


def _raw(name: str) -> str:
    for package in _PACKAGES:
        candidate = resources.files(package) / "sql" / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(f"no reference SQL named {name}")


def reference_sql(name: str) -> str:
    """The statement for ``name``; ``@report(other)`` inside it stands for other's statement."""
    text = _raw(name)
    return _INCLUDE.sub(lambda m: "(\n" + reference_sql(m.group(1)) + "\n)", text)


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        folder = resources.files(package) / "sql"
        if folder.is_dir():
            names += [p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(names)
