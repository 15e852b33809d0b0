"""SQL expression builders for models that must also be registered as catalog views."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from carelake.functions.text import NUMBER_PATTERN
from carelake.functions.times import TIMESTAMP_PATTERN


def quoted(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(expr: str, values: Iterable[str]) -> str:
    return f"{expr} IN ({', '.join(map(quoted, values))})"


def contains_any(expr: str, words: Iterable[str]) -> str:
    return (
        "(" + " OR ".join(f"contains({expr}, {quoted(word)})" for word in words) + ")"
    )


def case_when(rules: Mapping[str, str], default: str) -> str:
    branches = " ".join(
        f"WHEN {cond} THEN {quoted(label)}" for label, cond in rules.items()
    )
    return f"CASE {branches} ELSE {quoted(default)} END"


def trim_to_null(expr: str) -> str:
    return f"nullif(trim({expr}), '')"


def parse_timestamp(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, {quoted(TIMESTAMP_PATTERN)}, 1) AS timestamp_ntz)"


def parse_date(expr: str) -> str:
    return f"date({parse_timestamp(expr)})"


def parse_number(expr: str) -> str:
    number = f"try_cast({expr} AS double)"
    is_valid = (
        f"{expr} RLIKE {quoted(NUMBER_PATTERN)} AND abs({number}) < double('inf')"
    )
    return f"CASE WHEN {is_valid} THEN {number} END"


def run_query(build_sql: Callable[..., str], *tables: DataFrame) -> DataFrame:
    """Run a query over DataFrames. ``build_sql`` takes their table names and returns the SQL."""
    tables_by_name = {f"input_{index}_": table for index, table in enumerate(tables)}
    query = build_sql(*tables_by_name).replace("{", "{{").replace("}", "}}")
    for name in tables_by_name:
        query = query.replace(name, f"{{{name}}}")
    return tables[0].sparkSession.sql(query, **tables_by_name)
