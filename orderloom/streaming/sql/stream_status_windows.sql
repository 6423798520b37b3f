SELECT changed_at::DATE AS "day", order_status AS status,
       count(*) FILTER (sent_at <= changed_at + INTERVAL 24 HOUR) AS timely_changes,
       count(*) FILTER (sent_at > changed_at + INTERVAL 24 HOUR) AS late_changes
FROM typed_updates
GROUP BY 1, 2
