SELECT state, count(*) AS deliveries, avg(delay) AS avg_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay,
       avg((delay > 0)::INTEGER) * 100 AS late_pct, avg(delay) FILTER (delay > 0) AS avg_late_days
FROM order_facts
WHERE delay IS NOT NULL
GROUP BY state
