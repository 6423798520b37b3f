SELECT count(*) AS total_customers, count(*) FILTER (n >= 2) AS repeat_customers,
       repeat_customers / total_customers * 100 AS repeat_customer_rate_pct,
       count(*) FILTER (accounts >= 2) AS multi_account_customers
FROM (SELECT count(*) AS n, count(DISTINCT id) AS accounts FROM order_facts GROUP BY unique_id)
HAVING count(*) > 0
