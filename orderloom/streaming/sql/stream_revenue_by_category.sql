SELECT product_category, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, count(*) AS items_count
FROM categorized_items
GROUP BY product_category
