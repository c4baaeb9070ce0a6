"""Reference SQL (DuckDB) for the revenue classes of products, ranked in one pass over all of them."""

from shelfwise.operators.joins_sql import SINGLE_LINES

PRODUCT_ABC_CLASSES_SQL = f"""WITH {SINGLE_LINES},
sold AS (SELECT product_id, coalesce(sum(CAST(spend AS DECIMAL(28,6))), 0) AS revenue FROM bronze_transactions WHERE product_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER w AS revenue_rank, sum(greatest(revenue, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS upto,
                  (SELECT sum(revenue) FROM sold WHERE revenue > 0) AS total
           FROM sold WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, CAST(revenue AS DOUBLE) AS revenue, revenue_rank,
       CASE WHEN revenue > 0 THEN CAST(upto AS DOUBLE) / CAST(total AS DOUBLE) ELSE 1.0 END AS cumulative_share,
       CASE WHEN revenue > 0 AND (upto - revenue) * 5 < total * 4 THEN 'A'
            WHEN revenue > 0 AND (upto - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
