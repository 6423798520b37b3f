WITH owed AS (
    SELECT order_id, coalesce(sum(revenue), 0) AS amount FROM priced_items GROUP BY 1
), received AS (
    SELECT order_id, coalesce(sum(payment_value::TEXT::DECIMAL(18, 2)), 0) AS amount
    FROM typed_payments GROUP BY 1
)
SELECT order_id, coalesce(owed.amount, 0)::DOUBLE AS due,
       coalesce(received.amount, 0)::DOUBLE AS paid,
       (coalesce(received.amount, 0) - coalesce(owed.amount, 0))::DOUBLE AS difference,
       CASE WHEN owed.amount IS NULL THEN 'no_items'
            WHEN received.amount IS NULL THEN 'no_payments'
            WHEN received.amount > owed.amount THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM owed FULL JOIN received USING (order_id)
WHERE order_id IS NOT NULL AND owed.amount IS DISTINCT FROM received.amount
