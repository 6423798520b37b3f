WITH per_order AS (
    SELECT _id, string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS types,
           count(*) AS n, sum(paid) AS paid
    FROM payment_facts GROUP BY _id
)
SELECT coalesce(types, '') AS combination, count(*) AS orders_count,
       count(*) / (SELECT count(*) FROM store) * 100 AS orders_pct,
       coalesce(sum(n), 0)::BIGINT AS payments_count, coalesce(sum(paid), 0)::DOUBLE AS total_value
FROM store LEFT JOIN per_order USING (_id)
GROUP BY 1
