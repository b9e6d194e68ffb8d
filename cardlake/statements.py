"""Independent DuckDB statements of what the queries return, against which the tests compare them.

Each `.sql` file in the package holds one SELECT. It may read the tables of a bronze snapshot, and
any other file by its name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def statement_names() -> set[str]:
    return set(_load_sql_files())


def _find_dependencies(select: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", select)) & statement_names()
    )


def inline_dependencies(select: str) -> str:
    """Make a SELECT self-contained by putting the files that it reads in front of it."""
    needs, waiting = {}, _find_dependencies(select)
    while waiting:
        name = waiting.pop()
        needs[name] = _find_dependencies(_load_sql_files()[name])
        waiting += needs[name]
    steps = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in TopologicalSorter(needs).static_order()
    )
    return f"WITH {steps}\nSELECT * FROM (\n{select})" if steps else select


def load_statement(name: str) -> str:
    """The self-contained statement of the file `<name>.sql`."""
    return inline_dependencies(_load_sql_files()[name])
