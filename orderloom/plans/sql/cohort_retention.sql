WITH cohorts AS (
    SELECT unique_id, min(purchase_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM person_orders GROUP BY unique_id
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
       cohort_size, count(DISTINCT unique_id) AS active_customers,
       count(DISTINCT unique_id) / cohort_size * 100 AS retention_pct,
       sum(order_revenue)::DOUBLE AS total_revenue
FROM person_orders JOIN cohorts USING (unique_id)
GROUP BY 1, 2, 3
