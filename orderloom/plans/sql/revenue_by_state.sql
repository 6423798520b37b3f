SELECT state, sum(revenue)::DOUBLE AS total_revenue
FROM item_facts
GROUP BY state
ORDER BY total_revenue DESC, state NULLS LAST
LIMIT 10
