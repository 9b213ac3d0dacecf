"""SQL text fragments for cross-checking reports in an embedded SQL engine (DuckDB).

The reference queries next to each report use these so that both sides round the
same way: exact integral division on 128-bit integers, half away from zero.
"""


def half_up_sql(num: str, den: str, places: int) -> str:
    """DuckDB text for ``num / den`` rounded half-up to ``places`` decimals, as DOUBLE."""
    s = 10 ** places
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    return f"(CAST(sign({n}) * ((2 * {s} * abs({n}) + {d}) // NULLIF(2 * {d}, 0)) AS DOUBLE) / {s})"


def mean_sql(col: str, places: int) -> str:
    return half_up_sql(f"SUM({col})", f"COUNT({col})", places)


def pct_sql(part: str, whole: str, places: int = 1) -> str:
    return half_up_sql(f"100 * ({part})", whole, places)


def money_sql(total: str) -> str:
    return f"CAST(ROUND({total}, 2) AS DOUBLE)"
