SELECT coalesce(i.product_category, 'unknown') AS product_category, payment_type,
       sum(paid::DOUBLE * revenue / p.order_revenue) AS allocated_value
FROM payment_facts p JOIN item_facts i USING (_id)
WHERE p.order_revenue > 0
GROUP BY 1, 2
UNION ALL
SELECT NULL, payment_type, sum(paid)::DOUBLE FROM payment_facts WHERE order_revenue <= 0 GROUP BY 2
