WITH ranked AS (
    SELECT product_id, sum(revenue) AS amount, row_number() OVER best_first AS "rank",
           sum(sum(revenue)) OVER best_first AS reached, sum(sum(revenue)) OVER () AS overall
    FROM item_facts WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING sum(revenue) > 0
    WINDOW best_first AS (ORDER BY sum(revenue) DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS total_revenue, "rank",
       reached::DOUBLE / overall * 100 AS cumulative_pct,
       CASE WHEN reached - amount < 0.80 * overall THEN 'A'
            WHEN reached - amount < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
