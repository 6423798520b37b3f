WITH RECURSIVE held AS (
    SELECT DISTINCT _id, product_category FROM item_facts WHERE product_category <> 'unknown'
), needed AS (
    SELECT greatest(5, count(DISTINCT _id) / 200) FROM held
), contained AS (
    SELECT _id, [product_category] AS categories, count(*) OVER (PARTITION BY product_category) AS n
    FROM held
    UNION ALL
    SELECT _id, list_append(categories, product_category),
           count(*) OVER (PARTITION BY categories, product_category)
    FROM contained JOIN held USING (_id)
    WHERE n >= (FROM needed) AND product_category > categories[-1]
)
SELECT DISTINCT categories, len(categories)::INTEGER AS set_size, n AS orders_count,
       n / (SELECT count(DISTINCT _id) FROM held) AS support
FROM contained
WHERE n >= (FROM needed)
