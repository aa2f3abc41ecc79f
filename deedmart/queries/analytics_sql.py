"""DuckDB reference SQL for the queries in ``queries.analytics`` that can be expressed in SQL."""

from deedmart.queries.common_sql import STAR

PRICED_SALES = f"""(
    SELECT *, transaction_value_aed::DOUBLE / (actual_area_sqm::DOUBLE * 10.7639104) AS price
    FROM {STAR}
    WHERE transaction_group = 'SALES' AND transaction_value_aed > 0 AND actual_area_sqm > 0)"""

AREA_PRICE_GROWTH = f"""
WITH quarters AS (
    SELECT area_name, date_trunc('quarter', transaction_date)::DATE AS quarter,
           count(*) AS line_items, median(price) AS median_price
    FROM {PRICED_SALES} WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
SELECT this.*, this.median_price / earlier.median_price - 1 AS yearly_growth
FROM quarters AS this LEFT JOIN quarters AS earlier
  ON earlier.area_name IS NOT DISTINCT FROM this.area_name
 AND earlier.quarter = this.quarter - INTERVAL 1 YEAR"""
