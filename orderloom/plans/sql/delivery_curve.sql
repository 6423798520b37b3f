WITH taken AS (
    SELECT state, purchase_timestamp::DATE AS bought,
           delivered_customer_date::DATE - purchase_timestamp::DATE AS took,
           max(purchase_timestamp::DATE) OVER () - purchase_timestamp::DATE AS watched
    FROM order_facts
    WHERE purchase_timestamp IS NOT NULL AND (status IN ('canceled', 'unavailable')) IS NOT TRUE
      AND (status IS DISTINCT FROM 'delivered' OR delivered_customer_date IS NOT NULL)
), arrivals AS (
    SELECT state, took::INTEGER AS "days", count(*) AS delivered
    FROM taken WHERE took BETWEEN 0 AND watched GROUP BY ALL
)
SELECT *, 100 - 100 * product(1 - delivered / waiting) OVER (PARTITION BY state ORDER BY "days")
              AS delivered_pct
FROM (
    SELECT arrivals.state, "days", count(*) AS waiting, delivered
    FROM arrivals
    JOIN taken ON taken.state IS NOT DISTINCT FROM arrivals.state AND least(took, watched) >= "days"
    GROUP BY ALL
)
