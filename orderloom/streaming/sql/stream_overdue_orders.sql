WITH followed AS (
    SELECT order_id,
           first(order_estimated_delivery_date ORDER BY changed_at, update_id)
               FILTER (order_estimated_delivery_date IS NOT NULL) AS promised_at,
           min(changed_at) FILTER (order_status IN ('delivered', 'canceled', 'unavailable'))
               AS closed_at
    FROM typed_updates WHERE order_id IS NOT NULL GROUP BY order_id
)
FROM (
    SELECT *, epoch(coalesce(closed_at, (SELECT max(changed_at) FROM order_updates)) - promised_at)
                  / 86400 AS overdue_days
    FROM followed
)
WHERE overdue_days > 0
