WITH totals AS (
    SELECT state, count(*) AS orders_count, sum(order_revenue)::DOUBLE AS total_revenue,
           avg(delay) AS avg_delay
    FROM order_facts GROUP BY state
), loyalty AS (
    SELECT state, avg((n >= 2)::INTEGER) * 100 AS repeat_customer_rate_pct
    FROM (SELECT state, count(*) AS n FROM order_facts GROUP BY state, id) GROUP BY state
), methods AS (
    SELECT state, first(payment_type ORDER BY n DESC, payment_type) AS top_payment_type
    FROM (SELECT state, payment_type, count(payment_type) AS n FROM payment_facts GROUP BY ALL)
    GROUP BY state
)
SELECT totals.*, repeat_customer_rate_pct, top_payment_type
FROM totals
JOIN loyalty ON loyalty.state IS NOT DISTINCT FROM totals.state
LEFT JOIN methods ON methods.state IS NOT DISTINCT FROM totals.state
