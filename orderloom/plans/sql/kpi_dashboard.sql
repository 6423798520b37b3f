WITH categories AS (
    SELECT product_category, sum(revenue)::DOUBLE AS revenue, count(*) AS units
    FROM item_facts GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
), states AS (
    SELECT state, sum(revenue)::DOUBLE AS revenue
    FROM item_facts GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
), methods AS (
    SELECT payment_type, count(*) AS uses, sum(paid)::DOUBLE AS paid,
           count(*) / (SELECT count(*) FROM payment_facts) * 100 AS percentage
    FROM payment_facts GROUP BY 1
)
SELECT 'revenue_by_category' AS kpi, product_category AS dimension,
       unnest(['total_revenue', 'items_count']) AS metric, unnest([revenue, units]) AS "value"
FROM categories
UNION ALL
SELECT 'revenue_by_state', state, 'total_revenue', revenue FROM states
UNION ALL
SELECT 'avg_delivery_delay', NULL, 'avg_delay', avg(delay) FROM order_facts HAVING count(delay) > 0
UNION ALL
SELECT 'repeat_customer_rate', NULL, 'repeat_customer_rate_pct', avg((n >= 2)::INTEGER) * 100
FROM (SELECT count(*) AS n FROM order_facts GROUP BY id) HAVING count(*) > 0
UNION ALL
SELECT 'payment_mix', payment_type, unnest(['count', 'total_value', 'percentage']),
       unnest([uses, paid, percentage])
FROM methods
