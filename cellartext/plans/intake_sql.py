"""DuckDB SQL reference queries for the intake jobs."""

from cellartext.plans.cleaning_sql import TIDIED_REVIEWS


def _is_outlier_sql(column: str) -> str:
    sorted_values = f"(SELECT list({column} ORDER BY {column}) AS v FROM t WHERE {column} IS NOT NULL)"
    q1, q3 = (
        f"(SELECT v[ceil({q} * len(v) / 4)::BIGINT] FROM {sorted_values})"
        for q in (1, 3)
    )
    margin = f"(3 * ({q3} - {q1}) + 1e-9)"
    return f"coalesce({column} NOT BETWEEN {q1} - {margin} AND {q3} + {margin}, false)"


OUTLIER_FLAGS = f"""
    WITH t AS (
        SELECT *, ln(if(price > 0 AND isfinite(price), price, NULL)) AS ln_price
        FROM ({TIDIED_REVIEWS})
    ), flagged AS (
        SELECT review_id, type, vintage, price, points,
               {_is_outlier_sql("vintage")} AS vintage_outlier,
               if(ln_price IS NULL, price IS NOT NULL, {_is_outlier_sql("ln_price")}) AS price_outlier,
               {_is_outlier_sql("points")} AS points_outlier
        FROM t
    )
    SELECT *, NOT (vintage_outlier OR price_outlier OR points_outlier) AS kept FROM flagged"""
