SELECT product_category,
       row_number() OVER (
           PARTITION BY product_category ORDER BY sum(revenue) DESC, product_id
       )::INTEGER AS "rank",
       product_id, sum(revenue)::DOUBLE AS total_revenue, count(*) AS items_count,
       count(DISTINCT _id) AS orders_count, count(DISTINCT unique_id) AS buyers
FROM item_facts
WHERE product_id IS NOT NULL
GROUP BY product_category, product_id
QUALIFY "rank" <= 10
