WITH held AS (
    SELECT _id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT _id, product_id FROM item_facts WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT _id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held a JOIN held b ON a._id = b._id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
