SELECT _id,
       list({order_item_id: order_item_id, product_id: product_id,
             product_category: coalesce(current_category, product_category),
             price: price, freight_value: freight_value} ORDER BY item_index) AS items,
       (count(current_category)
             FILTER (current_category IS DISTINCT FROM product_category))::INTEGER
           AS changed_items
FROM item_facts LEFT JOIN current_categories USING (product_id)
GROUP BY _id
HAVING changed_items > 0
