"""DuckDB SQL fragments for the reference statements of the queries.

The reference SQL restates each query's rules independently of the Spark
code, over the landed tables registered as views under their own names.  These
helpers spell the shared parsing and exact-arithmetic rules once.
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2026-04-15'"


def sql_id(c: str) -> str:
    """bigint from digits optionally followed by '.0', else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+(\\.0)?') "
            f"THEN try_cast(regexp_replace(trim({c}), '\\.0$', '') AS BIGINT) END")


def sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN try_cast(trim({c}) AS INTEGER) END"


def sql_decimal(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN try_cast(trim({c}) AS DOUBLE) END")


SQL_DATE_FORMS = (
    ("ymd", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("dmy", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("mdy", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%m-%d-%Y"),
    ("iso_time", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%dT%H:%M:%S"),
)


def sql_date_form(c: str, shape: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{shape}') THEN CAST(try_strptime(trim({c}), '{fmt}') AS DATE) END"


def sql_date(c: str) -> str:
    return "coalesce(" + ", ".join(sql_date_form(c, s, f) for _, s, f in SQL_DATE_FORMS) + ")"


def sql_round(x: str, places: int = 2) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38,9)), {places}) AS DOUBLE)"


def sql_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(20,6))) AS DOUBLE)"


def sql_mean(x: str) -> str:
    return f"(CAST(sum(CAST({x} AS DECIMAL(20,6))) AS DOUBLE) / nullif(count({x}), 0))"


def sql_div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0))"


def with_ctes(*ctes: str) -> str:
    """``WITH a AS (...), b AS (...)`` from ``name AS (...)`` fragments, duplicates dropped."""
    seen, parts = set(), []
    for cte in ctes:
        if cte not in seen:
            seen.add(cte)
            parts.append(cte)
    return "WITH " + ",\n".join(parts) + "\n"
