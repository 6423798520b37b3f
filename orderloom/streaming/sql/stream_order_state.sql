SELECT order_id, update_id, changed_at, customer_id, order_status AS status,
       order_purchase_timestamp AS purchase_timestamp, order_approved_at AS approved_at,
       order_delivered_customer_date AS delivered_customer_date,
       order_estimated_delivery_date AS estimated_delivery_date
FROM typed_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
