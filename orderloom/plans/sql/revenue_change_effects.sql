WITH sales AS (
    SELECT purchase_month,
           struct_pack(product_category, product_id,
                       only_in := if(product_id IS NULL, purchase_month, NULL)) AS product,
           count(*) AS units, sum(revenue) AS amount
    FROM item_facts WHERE purchase_month IS NOT NULL AND price + freight_value IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT * REPLACE ((purchase_month + INTERVAL 1 MONTH)::DATE AS purchase_month) FROM sales
)
SELECT purchase_month, product.product_category,
       sum(coalesce(s.amount, 0) - coalesce(e.amount, 0))::DOUBLE AS revenue_change,
       coalesce(sum((s.units - e.units) * e.amount / e.units), 0) AS volume_effect,
       coalesce(sum((s.amount / s.units - e.amount / e.units) * s.units), 0) AS price_effect,
       sum(if(e.units IS NULL, s.amount, 0))::DOUBLE AS gained_revenue,
       sum(if(s.units IS NULL, -e.amount, 0))::DOUBLE AS lost_revenue
FROM sales s FULL JOIN earlier e USING (purchase_month, product)
WHERE purchase_month > (SELECT min(purchase_month) FROM order_facts)
  AND purchase_month <= (SELECT max(purchase_month) FROM order_facts)
GROUP BY 1, 2
