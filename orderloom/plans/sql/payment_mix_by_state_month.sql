SELECT state, purchase_month, payment_type, count(*) AS payments_count,
       sum(paid)::DOUBLE AS total_value,
       count(*) / sum(count(*)) OVER all_types * 100 AS count_pct,
       sum(paid)::DOUBLE / nullif(sum(sum(paid)) OVER all_types, 0) * 100 AS value_pct,
       avg(payment_installments) AS avg_installments
FROM payment_facts
GROUP BY state, purchase_month, payment_type
WINDOW all_types AS (PARTITION BY state, purchase_month)
