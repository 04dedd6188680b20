"""Independent reference implementations of the queries, in DuckDB SQL over the archive's tables.

Each file holds one ``SELECT`` and may reference other files by name. Nondeterministic columns, such
as surrogate keys and load timestamps, are omitted. The tests compare Spark's results against these.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_WHITESPACE_PATTERN}$"
_ISO_TIME_PATTERN = rf"^{_WHITESPACE_PATTERN}(\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?){_WHITESPACE_PATTERN}$"

# Single-column macros available to the SQL files. They expand in order, so each may only use those below it.
_MACROS = {
    "read_time": "(written_time(CELL) - coalesce(TRY_CAST(nullif(zone_offset(CELL), '') || ':00' AS INTERVAL), '0s'))",
    "read_day": "written_time(CELL)::DATE",
    "written_time": r"TRY_CAST(regexp_replace(iso_text(CELL), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)",
    "zone_offset": r"ltrim(regexp_extract(iso_text(CELL), '[+-]\d\d:\d\d$'), '+')",
    "iso_text": f"regexp_extract(CELL, '{_ISO_TIME_PATTERN}', 1)",
    "read_amount": "TRY_CAST(number_text(CELL) AS DECIMAL(10, 2))",
    "read_int": "TRY_CAST(trunc(read_number(CELL)) AS INTEGER)",
    "read_number": "TRY_CAST(number_text(CELL) AS DOUBLE)",
    "number_text": f"regexp_extract(CELL, '{_NUMBER_PATTERN}', 1)",
    "unpadded": "trim(CELL, ' ' || chr(9) || chr(10) || chr(13))",
}


def build_statement(name: str) -> str:
    """Build a self-contained statement for a SQL file, inlining the files it depends on as CTEs."""
    sql_files = [
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    ]
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text() for file in sql_files
    }
    dependencies, pending = {}, [name]
    while pending:
        cte = pending.pop()
        dependencies[cte] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[cte]))
            & sql_by_name.keys()
        )
        pending += [
            dependency
            for dependency in dependencies[cte]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def _expand_macros(sql: str) -> str:
    for macro, body in _MACROS.items():
        sql = re.sub(
            rf"\b{macro}\(([\w.]+)\)",
            lambda match, body=body: body.replace("CELL", match[1]),
            sql,
        )
    return sql
