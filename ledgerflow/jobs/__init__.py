"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

The functions here wire sources to operators with default settings.  Where a
job's result can be stated in plain SQL, the SQL sits beside it as
``<name>.sql`` (read with ``reference_sql``) and the tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL, beside the jobs, that states what job ``name`` returns over tables named as in the folder.

    ``{{other}}`` in it stands for the SQL of job ``other``.
    """
    sql = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m[1]), sql)


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
