WITH months AS (
    SELECT purchase_month, count(*) AS orders_count, count(DISTINCT id) AS customers,
           sum(order_revenue) AS revenue, avg(delay) AS avg_delay
    FROM order_facts GROUP BY purchase_month
)
SELECT m.purchase_month, m.orders_count, m.customers, m.revenue::DOUBLE AS total_revenue,
       m.revenue::DOUBLE / m.orders_count AS avg_order_value,
       (m.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0) * 100 AS growth_pct,
       m.avg_delay
FROM months m
LEFT JOIN months earlier ON earlier.purchase_month = m.purchase_month - INTERVAL 1 MONTH
