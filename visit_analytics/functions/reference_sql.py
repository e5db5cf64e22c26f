"""The typed readings of ``values`` written as DuckDB SQL expressions.

The operators' reference SQL (constants named ``*_SQL`` beside each operator)
is built from these, so both sides read ratings, money, times and days the
same way. Parameters appear as ``$name`` placeholders for ``string.Template``.
"""

from __future__ import annotations

from string import Template

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"
DAY_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def rating(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{NUMBER_RE}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def rating_units(c: str) -> str:
    """The rating in millionths, as an exact integer."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '{NUMBER_RE}') "
        f"THEN CAST(TRY_CAST(trim({c}) AS DECIMAL(18,6)) * 1000000 AS HUGEINT) END)"
    )


def amount(c: str = "sales_amount") -> str:
    return f"TRY_CAST({c} AS DECIMAL(12,2))"


def money(c: str = "sales_amount") -> str:
    """The amount in cents' precision for totals, which may be larger than a typed amount."""
    return f"TRY_CAST({c} AS DECIMAL(22,2))"


def visit_time(c: str = "visit_date") -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{TIME_RE}') "
        f"THEN TRY_CAST(replace(substr({c}, 1, 19), 'T', ' ') AS TIMESTAMP) END)"
    )


def day_of(c: str = "visit_day") -> str:
    return f"(CASE WHEN regexp_full_match({c}, '{DAY_RE}') THEN TRY_CAST({c} AS DATE) END)"


def round2_units(total_units: str, count: str, units: int = 1) -> str:
    """total_units / (units * count) rounded half up to two decimals, as a double."""
    num = f"(200 * abs(CAST({total_units} AS HUGEINT)))"
    den = f"(CAST({count} AS HUGEINT) * {units})"
    return (
        f"(CASE WHEN {count} > 0 THEN sign({total_units}) * "
        f"(({num} + {den}) // (2 * {den})) / 100.0 END)"
    )


def render(template: str, **params) -> str:
    """Fill ``$name`` placeholders with SQL literals."""
    return Template(template).safe_substitute({k: _literal(v) for k, v in params.items()})


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


PLACE_CUISINES = (
    "SELECT DISTINCT place_id, c AS cuisine FROM "
    "(SELECT place_id, unnest(served_cuisines) AS c FROM restaurant_profiles) "
    "WHERE c IS NOT NULL AND place_id IS NOT NULL"
)
