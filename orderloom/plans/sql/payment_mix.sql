SELECT payment_type, count(*) AS "count", sum(paid)::DOUBLE AS total_value,
       count(*) / (SELECT count(*) FROM payment_facts) * 100 AS percentage
FROM payment_facts
GROUP BY payment_type
ORDER BY "count" DESC, payment_type NULLS LAST
