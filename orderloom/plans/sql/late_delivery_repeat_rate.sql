SELECT CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 7 THEN 'late'
            WHEN delay > 7 THEN 'very_late' ELSE 'unknown' END AS first_delivery,
       count(*) AS customers, count(*) FILTER (n >= 2) AS repeat_customers,
       avg((n >= 2)::INTEGER) * 100 AS repeat_pct
FROM (SELECT first(delay ORDER BY purchase_timestamp, _id) AS delay, count(*) AS n
      FROM person_orders GROUP BY unique_id)
GROUP BY 1
