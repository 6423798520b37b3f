SELECT _id, status, purchase_timestamp, state, city, len(items)::INTEGER AS items_count
FROM order_facts
WHERE state = 'VQ' AND city = 'Vila Zorém'
