SELECT order_id, customer_id, order_status AS status,
       times[1] AS purchase_timestamp, times[2] AS approved_at,
       times[3] AS delivered_customer_date, times[4] AS estimated_delivery_date,
       (len([t FOR t IN texts IF NOT list_contains(tokens, t)]) - list_count(times))::INTEGER
           AS bad_dates
FROM (
    SELECT if(list_contains(tokens, COLUMNS('_id$|status')), NULL, COLUMNS('_id$|status')),
           tokens, texts,
           [if(regexp_full_match(t, pattern), try_cast(t AS TIMESTAMP), NULL) FOR t IN texts]
               AS times
    FROM (SELECT *, (FROM missing_tokens) AS tokens, (FROM time_pattern) AS pattern,
                 [order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
                  order_estimated_delivery_date] AS texts
          FROM raw_orders)
)
