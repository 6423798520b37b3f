WITH waiting AS (
    SELECT _id FROM store ANTI JOIN typed_orders ON _id = order_id
), all_items AS (
    SELECT _id, order_item_id, product_id,
           coalesce(current_category, 'unknown') AS product_category,
           price, freight_value, 1 AS added
    FROM typed_items
    JOIN waiting ON _id = order_id
    LEFT JOIN current_categories USING (product_id)
    ANTI JOIN item_facts USING (_id, order_item_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY _id, order_item_id
        ORDER BY product_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST)
    UNION ALL
    SELECT _id, order_item_id, product_id, product_category, price, freight_value, 0 FROM item_facts
), all_payments AS (
    SELECT _id, payment_sequential, payment_type, payment_installments, payment_value, 1 AS added
    FROM typed_payments
    JOIN waiting ON _id = order_id
    ANTI JOIN payment_facts USING (_id, payment_sequential)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY _id, payment_sequential
        ORDER BY payment_type NULLS FIRST, payment_installments, payment_value NULLS FIRST)
    UNION ALL
    SELECT _id, payment_sequential, payment_type, payment_installments, payment_value, 0
    FROM payment_facts
), item_lists AS (
    SELECT _id, sum(added) AS new_items,
           list(struct_pack(order_item_id, product_id, product_category, price, freight_value)
                ORDER BY order_item_id NULLS FIRST, product_id NULLS FIRST,
                         product_category NULLS FIRST, price NULLS FIRST,
                         freight_value NULLS FIRST) AS items
    FROM all_items GROUP BY _id
), payment_lists AS (
    SELECT _id, sum(added) AS new_payments,
           list(struct_pack(payment_sequential, payment_type, payment_installments, payment_value)
                ORDER BY payment_sequential NULLS FIRST, payment_type NULLS FIRST,
                         payment_installments NULLS FIRST, payment_value NULLS FIRST) AS payments
    FROM all_payments GROUP BY _id
)
SELECT _id, coalesce(items, []) AS items, coalesce(payments, []) AS payments,
       coalesce(new_items, 0)::INTEGER AS items_added,
       coalesce(new_payments, 0)::INTEGER AS payments_added
FROM item_lists FULL JOIN payment_lists USING (_id)
WHERE new_items > 0 OR new_payments > 0
