SELECT link, id, count(*) AS row_count
FROM (
    SELECT 'order_customer' AS link, customer_id AS id
    FROM typed_orders ANTI JOIN typed_customers USING (customer_id)
    UNION ALL
    SELECT 'item_product', product_id FROM typed_items ANTI JOIN typed_products USING (product_id)
    UNION ALL
    SELECT 'item_order', order_id FROM typed_items ANTI JOIN typed_orders USING (order_id)
    UNION ALL
    SELECT 'payment_order', order_id FROM typed_payments ANTI JOIN typed_orders USING (order_id)
)
GROUP BY ALL
