WITH persons AS (
    SELECT unique_id,
           date_diff('day', max(purchase_timestamp)::DATE,
                     (max(max(purchase_timestamp)) OVER ())::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(order_revenue)::DOUBLE AS monetary
    FROM person_orders GROUP BY unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM persons
