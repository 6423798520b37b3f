WITH RECURSIVE links AS (
    SELECT id, unique_id FROM order_facts WHERE id IS NOT NULL
    UNION
    SELECT customer_id, customer_unique_id FROM typed_customers WHERE customer_id IS NOT NULL
), reachable AS (
    SELECT id AS origin, id FROM links
    UNION
    SELECT origin, other.id FROM reachable JOIN links USING (id) JOIN links other USING (unique_id)
), buyers AS (
    SELECT count(*) AS n, count(DISTINCT id) AS accounts
    FROM order_facts JOIN (SELECT origin, min(id) AS buyer FROM reachable GROUP BY 1) ON origin = id
    GROUP BY buyer
)
SELECT count(*) AS total_customers, count(*) FILTER (n >= 2) AS repeat_customers,
       repeat_customers / total_customers * 100 AS repeat_customer_rate_pct,
       count(*) FILTER (accounts >= 2) AS multi_account_customers
FROM buyers
HAVING count(*) > 0
