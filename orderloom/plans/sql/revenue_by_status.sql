SELECT status, count(*) AS orders_count, sum(order_revenue)::DOUBLE AS total_revenue,
       total_revenue / (SELECT nullif(sum(order_revenue), 0) FROM order_facts) * 100 AS revenue_pct,
       coalesce(sum(paid), 0)::DOUBLE AS total_paid
FROM order_facts LEFT JOIN (SELECT _id, sum(paid) AS paid FROM payment_facts GROUP BY 1) USING (_id)
GROUP BY status
