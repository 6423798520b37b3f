SELECT product_category, sum(revenue)::DOUBLE AS total_revenue, count(*) AS items_count
FROM item_facts
GROUP BY product_category
ORDER BY total_revenue DESC, product_category NULLS LAST
LIMIT 10
