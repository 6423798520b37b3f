WITH sales AS (
    SELECT product_category, purchase_timestamp::DATE AS "day", revenue
    FROM item_facts WHERE purchase_timestamp IS NOT NULL
), calendar AS (
    SELECT generate_series(min("day"), max("day"), INTERVAL 1 DAY) FROM sales
), zeros AS (
    SELECT product_category, unnest((FROM calendar))::DATE, 0
    FROM (SELECT DISTINCT product_category FROM sales)
), series AS (
    SELECT product_category, "day", sum(revenue) AS amount
    FROM (FROM sales UNION ALL FROM zeros) GROUP BY ALL
)
SELECT product_category, "day", amount::DOUBLE AS revenue,
       avg(amount) OVER (PARTITION BY product_category ORDER BY "day" ROWS 6 PRECEDING) AS mean_7d,
       sum(amount) OVER (PARTITION BY product_category ORDER BY "day")::DOUBLE AS running_revenue
FROM series
