WITH taken AS (
    SELECT *, max(purchase_timestamp::DATE) OVER () AS last_day
    FROM order_facts
    WHERE purchase_timestamp IS NOT NULL AND (status IN ('canceled', 'unavailable')) IS NOT TRUE
), open_days AS (
    SELECT state, estimated_delivery_date,
           unnest(generate_series(purchase_timestamp::DATE,
                                  least(delivered_customer_date::DATE - 1, last_day),
                                  INTERVAL 1 DAY))::DATE AS "day"
    FROM taken
)
SELECT state, "day", count(*) AS open_orders,
       count(*) FILTER (estimated_delivery_date::DATE < "day") AS overdue_orders
FROM open_days
GROUP BY state, "day"
