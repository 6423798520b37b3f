SELECT _id, item_index, status, purchase_timestamp, id AS customer_id, state, order_item_id,
       product_id, product_category, price, freight_value,
       if(price + freight_value IS NULL, NULL, revenue::DOUBLE) AS revenue
FROM item_facts
