SELECT _id, status, purchase_timestamp, state, city, len(items)::INTEGER AS items_count
FROM order_facts
WHERE purchase_timestamp >= '2023-11-20 12:00:00' AND purchase_timestamp < '2023-12-04 12:00:00'
