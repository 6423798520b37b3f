SELECT table_name, id, seq, count(*) AS row_count, count(DISTINCT content) AS variants
FROM (
    SELECT 'raw_orders' AS table_name, order_id AS id, NULL::INTEGER AS seq, to_json(r) AS content
    FROM typed_orders r
    UNION ALL SELECT 'raw_customers', customer_id, NULL, to_json(r) FROM typed_customers r
    UNION ALL SELECT 'raw_products', product_id, NULL, to_json(r) FROM typed_products r
    UNION ALL SELECT 'raw_order_items', order_id, order_item_id, to_json(r) FROM typed_items r
    UNION ALL SELECT 'raw_payments', order_id, payment_sequential, to_json(r) FROM typed_payments r
)
WHERE id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
