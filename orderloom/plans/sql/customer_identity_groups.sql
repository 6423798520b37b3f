WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM typed_customers
    WHERE customer_id IS NOT NULL
), reachable AS (
    SELECT customer_id AS origin, customer_id FROM links
    UNION
    SELECT origin, other.customer_id
    FROM reachable JOIN links USING (customer_id) JOIN links other USING (customer_unique_id)
)
SELECT origin AS customer_id, min(links.customer_id) AS group_id,
       count(DISTINCT links.customer_id) AS accounts,
       count(DISTINCT customer_unique_id) AS person_ids
FROM reachable JOIN links USING (customer_id)
GROUP BY origin
