"""Reference SQL of the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes the result of the job of that name in
DuckDB over the same tables registered as views.  The test suite runs both
and compares them as multisets.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none.

    ``{job}`` in a file stands for the SQL of another job.  Job names start
    with a small letter, unlike the code points of a pattern (``\\x{00A0}``).
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return re.sub(r"\{([a-z]\w*)\}", lambda other: reference_sql(other[1]), path.read_text())


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
