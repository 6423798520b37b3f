SELECT id AS customer_id, count(*) OVER account AS orders_count,
       min(purchase_timestamp) OVER account AS first_purchase,
       _id AS second_order_id, purchase_timestamp AS second_purchase
FROM order_facts
WHERE id IS NOT NULL AND purchase_timestamp IS NOT NULL
WINDOW account AS (PARTITION BY id)
QUALIFY row_number() OVER (account ORDER BY purchase_timestamp, _id) = 2
