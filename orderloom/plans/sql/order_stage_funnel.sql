SELECT purchase_month, count(*) AS purchased, count(*) FILTER (is_approved) AS approved,
       count(*) FILTER (is_delivered) AS delivered,
       count(*) FILTER (is_delivered AND delay <= 0) AS on_time,
       avg(epoch(approved_at - purchase_timestamp)) FILTER (is_approved) / 3600
           AS avg_approval_hours,
       avg(epoch(delivered_customer_date - approved_at)) FILTER (is_delivered) / 86400
           AS avg_transit_days
FROM (SELECT *, approved_at >= purchase_timestamp AS is_approved,
             is_approved AND delivered_customer_date >= approved_at AS is_delivered
      FROM order_facts)
WHERE purchase_timestamp IS NOT NULL
GROUP BY purchase_month
