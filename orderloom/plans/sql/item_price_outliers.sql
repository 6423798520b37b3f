WITH ranked AS (
    SELECT *, price::TEXT::DECIMAL(18, 2) AS amount,
           row_number() OVER (PARTITION BY product_id ORDER BY price) AS place,
           count(*) OVER (PARTITION BY product_id) AS n
    FROM typed_items WHERE product_id IS NOT NULL AND price IS NOT NULL
), medians AS (
    SELECT product_id, price AS median_price, amount AS usual
    FROM ranked WHERE n >= 5 AND place = (n + 1) // 2 AND amount > 0
)
SELECT order_id, order_item_id, product_id, price, median_price,
       if(amount > usual, 'high', 'low') AS direction
FROM ranked JOIN medians USING (product_id)
WHERE amount > 5 * usual OR 5 * amount < usual
