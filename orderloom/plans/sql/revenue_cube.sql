SELECT grouping(purchase_month) = 0 AS by_month, grouping(state) = 0 AS by_state,
       grouping(product_category) = 0 AS by_category, purchase_month, state, product_category,
       count(*) AS items_count, count(DISTINCT _id) AS orders_count,
       sum(revenue)::DOUBLE AS total_revenue,
       coalesce(sum(freight_value::TEXT::DECIMAL(18, 2)), 0)::DOUBLE AS total_freight
FROM item_facts
GROUP BY CUBE (purchase_month, state, product_category)
HAVING count(*) > 0
