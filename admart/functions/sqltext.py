"""SQL text fragments for the reference SQL kept beside each job.

The reference SQL states what a job returns in plain SQL, runnable on an
independent engine (DuckDB) over the same raw tables, so tests can compare
the two.  These helpers write the fragments that would otherwise repeat:
exact half-up ratios, micros conversion and newest-row selection.
"""

from __future__ import annotations

from collections.abc import Sequence


def units(micros: str) -> str:
    """Micros (integer) as exact decimal(24,6) units."""
    return f"CAST(CAST({micros} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6))"


def guarded_units(text: str) -> str:
    """Digits-only text in micros as units, else NULL."""
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+') "
            f"THEN TRY_CAST(TRY_CAST({text} AS DECIMAL(38,0)) * 0.000001 "
            f"AS DECIMAL(24,6)) END")


def _scaled(x: str) -> str:
    # Every operand has at most six decimals, so x * 10^6 is an integer.
    return f"CAST(CAST({x} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def ratio(numerator: str, denominator: str) -> str:
    """numerator / denominator rounded half up (away from zero) to six
    decimals, exactly, with HUGEINT arithmetic; NULL unless the denominator
    is above zero."""
    n, d = _scaled(numerator), _scaled(denominator)
    q = (f"CASE WHEN {n} >= 0 THEN ({n} * 2000000 + {d}) // (2 * {d}) "
         f"ELSE -((-{n} * 2000000 + {d}) // (2 * {d})) END")
    return (f"CASE WHEN ({denominator}) > 0 THEN "
            f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(24,6)) END")


def kpi_exprs(cost: str, clicks: str, impressions: str, views: str,
              conversions: str, value: str) -> dict[str, str]:
    """The eight KPI expressions by column name, cost in units."""
    return {
        "avg_cpc": ratio(cost, clicks),
        "avg_cpm": ratio(f"({cost}) * 1000", impressions),
        "avg_cpv": ratio(cost, views),
        "ctr": ratio(f"({clicks}) * 100", impressions),
        "cpa": ratio(cost, impressions),
        "conversion_rate": ratio(f"({conversions}) * 100", impressions),
        "roi": f"CAST({ratio(value, cost)} - 1 AS DECIMAL(24,6))",
        "aov": ratio(value, conversions),
    }


def select_list(exprs: dict[str, str], columns: Sequence[str]) -> str:
    """``expr AS name`` for each column, in order."""
    return ",\n  ".join(f"{exprs[c]} AS {c}" for c in columns)


def ts(value) -> str:
    """A timestamp literal."""
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S.%f}'"


def newest(table: str, key: Sequence[str], order: Sequence[str],
           where: str = "TRUE", columns: str = "* EXCLUDE (rn_)") -> str:
    """Rows of ``table`` (filtered by ``where``) that are first per ``key`` by
    newest load, then ``order`` ascending with NULLs first."""
    tie = "".join(f", {c} ASC NULLS FIRST" for c in order)
    return (f"SELECT {columns} FROM (SELECT *, row_number() OVER ("
            f"PARTITION BY {', '.join(key)} ORDER BY create_timestamp DESC{tie}"
            f") AS rn_ FROM {table} WHERE {where}) WHERE rn_ = 1")


def registered_ids() -> str:
    """Distinct registered account ids from the registry (as a subquery):
    trimmed, dashes removed, exactly ten digits, read as BIGINT."""
    cleaned = ("replace(regexp_replace(account_id, '^\\s+|\\s+$', '', 'g'), "
               "'-', '')")
    return (f"SELECT DISTINCT CAST({cleaned} AS BIGINT) AS account_id "
            f"FROM ad_accounts WHERE regexp_full_match({cleaned}, '[0-9]{{10}}')")


def cleaned_id(column: str = "account_id") -> str:
    """A registry id cleaned to BIGINT, or NULL."""
    cleaned = (f"replace(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), "
               f"'-', '')")
    return (f"CASE WHEN regexp_full_match({cleaned}, '[0-9]{{10}}') "
            f"THEN CAST({cleaned} AS BIGINT) END")


def normalized_term(column: str) -> str:
    """NFC, lower-cased, trimmed, inner white space collapsed."""
    return (f"regexp_replace(regexp_replace(lower(nfc_normalize({column})), "
            f"'^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')")
