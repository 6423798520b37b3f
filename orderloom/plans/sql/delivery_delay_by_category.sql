SELECT product_category, count(*) AS deliveries, avg(delay) AS avg_delay,
       avg((delay > 0)::INTEGER) * 100 AS late_pct,
       sum(if(delay > 0, revenue, 0))::DOUBLE AS late_revenue
FROM (SELECT _id, product_category, delay, sum(revenue) AS revenue FROM item_facts GROUP BY ALL)
WHERE delay IS NOT NULL
GROUP BY product_category
