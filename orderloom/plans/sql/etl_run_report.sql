SELECT (SELECT count(*) FROM raw_orders) AS order_rows,
       (SELECT count(*) FROM offered_documents) AS joined_rows,
       count(*) AS documents_stored,
       (SELECT count(*) FROM offered_documents) - count(*) AS documents_rejected,
       coalesce(sum(len(items)), 0)::BIGINT AS items_stored,
       coalesce(sum(len(payments)), 0)::BIGINT AS payments_stored,
       count(*) FILTER (len(items) = 0) AS without_items,
       count(*) FILTER (len(payments) = 0) AS without_payments
FROM loaded_documents
