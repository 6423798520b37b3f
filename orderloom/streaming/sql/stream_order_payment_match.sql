WITH placed AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchase_timestamp
    FROM typed_orders GROUP BY 1
), received AS (
    SELECT order_id, count(*) AS n, sum(payment_value::TEXT::DECIMAL(18, 2)) AS amount
    FROM typed_payments GROUP BY 1
)
SELECT order_id,
       CASE WHEN placed.order_id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_payment'
            ELSE 'matched' END AS outcome,
       purchase_timestamp, coalesce(n, 0) AS payments_count, coalesce(amount, 0)::DOUBLE AS paid
FROM placed FULL JOIN received USING (order_id)
WHERE order_id IS NOT NULL
