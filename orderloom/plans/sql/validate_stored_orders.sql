FROM (
    SELECT _id, unnest([
        if(purchase_timestamp IS NULL, 'no_purchase_time', NULL),
        if(id IS NULL OR unique_id IS NULL, 'no_customer', NULL),
        if(len(items) = 0, 'no_items', NULL),
        if(len(payments) = 0, 'no_payments', NULL),
        if(approved_at < purchase_timestamp, 'approved_before_purchase', NULL),
        if(delivered_customer_date < purchase_timestamp, 'delivered_before_purchase', NULL),
        if(status = 'delivered' AND delivered_customer_date IS NULL, 'delivered_without_date', NULL)
    ]) AS "rule"
    FROM order_facts
) WHERE "rule" IS NOT NULL
UNION
SELECT _id, 'bad_amount' FROM item_facts WHERE (price >= 0 AND freight_value >= 0) IS NOT TRUE
UNION
SELECT _id, 'bad_amount' FROM payment_facts WHERE (payment_value >= 0) IS NOT TRUE
UNION
SELECT _id, 'repeated_position' FROM item_facts
GROUP BY _id, order_item_id HAVING count(order_item_id) > 1
UNION
SELECT _id, 'repeated_position' FROM payment_facts
GROUP BY _id, payment_sequential HAVING count(payment_sequential) > 1
