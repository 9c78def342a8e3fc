"""DuckDB reference query used by the tests, for the only model with a closed form in SQL."""

from shopledger.operators.sql import DATED_COSTS, DISTINCT_ORDERS

SPEND_RESPONSE_FIT = f"""
    SELECT shop, count(*) AS day_count,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END
               AS r_squared
    FROM (SELECT shop, x, count(created_at) AS y
          FROM (SELECT shop, date, sum(cost) AS x FROM ({DATED_COSTS})
                WHERE cost IS NOT NULL GROUP BY 1, 2)
          LEFT JOIN ({DISTINCT_ORDERS}) ON project_name = shop AND created_at::DATE = date
          GROUP BY shop, date, x)
    GROUP BY 1"""
