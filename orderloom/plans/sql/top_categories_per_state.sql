SELECT state,
       row_number() OVER (
           PARTITION BY state ORDER BY revenue DESC, product_category NULLS LAST
       )::INTEGER AS "rank",
       product_category, revenue::DOUBLE AS total_revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY state), 0) * 100 AS share_pct
FROM (SELECT state, product_category, sum(revenue) AS revenue FROM item_facts GROUP BY ALL)
QUALIFY "rank" <= 3
