SELECT _id, unique_id, row_number() OVER history AS order_no,
       epoch(purchase_timestamp - lag(purchase_timestamp) OVER history) / 86400
           AS days_since_previous,
       order_revenue::DOUBLE AS order_revenue,
       (sum(order_revenue) OVER history)::DOUBLE AS revenue_to_date
FROM person_orders
WINDOW history AS (PARTITION BY unique_id ORDER BY purchase_timestamp, _id)
