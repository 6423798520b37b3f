WITH newest AS (
    FROM typed_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT _id, status, purchase_timestamp, approved_at, delivered_customer_date,
       estimated_delivery_date, NULL::BIGINT AS update_id
FROM order_facts ANTI JOIN newest ON _id = order_id
UNION ALL
SELECT order_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date, update_id
FROM newest SEMI JOIN store ON _id = order_id
