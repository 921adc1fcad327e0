"""Reference SQL implementations of the jobs, in the DuckDB dialect.

They share no code with the jobs and favour clarity over scalability, so they serve as both a readable
specification and an independent check. Each lives in the `sql` directory of its job's package
and may use the views in `shared_views.sql` and the macros below.
"""

from __future__ import annotations

import re
from importlib.resources import files

_MACROS = {
    "as_id": r"TRY_CAST(regexp_extract(@, '^[[:cntrl:] ]*([+-]?[0-9]+)[[:cntrl:] ]*$', 1) AS BIGINT)",
    "as_date": r"""list_transform(
        [regexp_extract(@, '(?s)^[[:cntrl:] ]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?[[:cntrl:] ]*$',
                        ['y', 'm', 'd'])],
        lambda p: TRY_CAST(p.y || '-' || if(p.m = '', '1', p.m) || '-' || if(p.d = '', '1', p.d) AS DATE))[1]""",
    "csv_fields": r"""list_transform(
        regexp_extract_all(',' || @, '(?s),("(?:[^"\\]|\\.?)*"?[^,]*|[^,]*)', 1),
        lambda f: nullif(if(starts_with(f, '"'),
            regexp_replace(regexp_extract(f, '(?s)^"((?:[^"\\]|\\.)*)', 1), '\\(["\\])', '\1', 'g'), f), ''))""",
}
_MACRO_CALL = re.compile(rf"\b({'|'.join(_MACROS)})\(([\w.]+)\)")


def load_statement(package: str, name: str) -> str:
    """Load and expand `<package>/sql/<name>.sql`, ready to run against tables named as in the warehouse."""
    return expand_query(
        (files("hireforge") / package / "sql" / f"{name}.sql").read_text()
    )


def expand_query(query: str) -> str:
    """Prepend the shared views to `query` and expand macros."""
    views = (files("hireforge") / "shared_views.sql").read_text()
    sql = f"{views}\nSELECT * FROM (\n{query}\n)"
    return _MACRO_CALL.sub(lambda match: _MACROS[match[1]].replace("@", match[2]), sql)
