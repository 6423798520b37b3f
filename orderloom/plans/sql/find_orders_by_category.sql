SELECT _id, status, purchase_timestamp, state, city, len(items)::INTEGER AS items_count,
       len([i FOR i IN items IF i.product_category = 'board_games'])::INTEGER AS matching_items
FROM order_facts
WHERE matching_items > 0
