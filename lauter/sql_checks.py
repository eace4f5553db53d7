"""Reference SQL for validating query results with DuckDB.

Each query's SQL is stored next to its module in a file named after the query. It reads the input tables as
views, and may use the views in `shared_views.sql` and the `$` macros defined below.
"""

import inspect
import json
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

from lauter.spec import RECORD_FIELDS

_SQL_MACROS = {
    "record_fields": str(list(RECORD_FIELDS)),
    "record_columns": ", ".join(RECORD_FIELDS),
    "record_shape": f"'{json.dumps(dict.fromkeys(RECORD_FIELDS, 'TEXT'))}'",
    "silver_values": """REPLACE (
        replace($normalize(name), 'â', '-') AS name,
        nullif(replace($normalize(city), 'klagenfurt-am-w�rthersee', 'klagenfurt-am-worthersee'), '') AS city,
        nullif(replace(replace($normalize(state), 'k�rnten', 'karnten'),
            'nieder�sterreich', 'niederosterreich'), '') AS state,
        nullif($normalize(country), '') AS country)""",
}


def _normalize(column: str) -> str:
    without_marks = rf"regexp_replace(lower(trim({column}, ' ')), '\pM', '', 'g')"
    return rf"regexp_replace({without_marks}, '[\t-\r ]+', '_', 'g')"


def _fold(column: str) -> str:
    folded = r"if(regexp_matches(c, '[\x{C0}-\x{24F}\x{1E00}-\x{1EFF}]'), strip_accents(c), c)"
    return f"list_aggregate(list_transform(string_split({column}, ''), lambda c: {folded}), 'string_agg', '')"


def _loosen(column: str) -> str:
    return f"trim(replace({_fold(column)}, chr(160), '_'), '_')"


_FUNCTIONS = {"normalize": _normalize, "fold": _fold, "loosen": _loosen}


def expand_sql(statement: str) -> str:
    """Prepend the shared views to `statement` and expand all macros."""
    views = Path(__file__).with_name("shared_views.sql").read_text(encoding="utf-8")
    expanded = Template(f"{views}SELECT * FROM (\n{statement})").safe_substitute(
        _SQL_MACROS
    )
    return re.sub(
        r"\$(\w+)\((\w+)\)", lambda match: _FUNCTIONS[match[1]](match[2]), expanded
    )


def expected_sql(query: Callable) -> str | None:
    """Return the expanded reference SQL for `query`, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None
