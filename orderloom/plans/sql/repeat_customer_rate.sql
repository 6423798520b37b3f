SELECT count(*) FILTER (orders_count >= 2) / count(*) * 100 AS repeat_customer_rate_pct
FROM (SELECT count(*) AS orders_count FROM order_facts GROUP BY id)
HAVING count(*) > 0
