SELECT order_id, order_item_id, product_id, product_category, price, freight_value,
       revenue::DOUBLE AS revenue
FROM categorized_items
