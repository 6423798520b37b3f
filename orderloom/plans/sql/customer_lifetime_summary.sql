WITH favourites AS (
    SELECT unique_id, first(product_category ORDER BY n DESC, product_category) AS top_category
    FROM (SELECT unique_id, product_category, count(*) AS n
          FROM item_facts WHERE product_category <> 'unknown' GROUP BY ALL)
    GROUP BY unique_id
)
SELECT unique_id, count(*) AS orders_count, count(DISTINCT id) AS accounts,
       min(purchase_timestamp) AS first_purchase, max(purchase_timestamp) AS last_purchase,
       sum(order_revenue)::DOUBLE AS total_revenue,
       first(state ORDER BY purchase_timestamp DESC NULLS LAST, _id DESC) AS last_state,
       top_category
FROM order_facts LEFT JOIN favourites USING (unique_id)
WHERE unique_id IS NOT NULL
GROUP BY unique_id, top_category
