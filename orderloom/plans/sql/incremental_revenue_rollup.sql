SELECT date_trunc('month', "order".purchase_timestamp)::DATE AS purchase_month, customer.state,
       item.product_category, count(*) AS items_count,
       coalesce(sum(item.price::TEXT::DECIMAL(18, 2) + item.freight_value::TEXT::DECIMAL(18, 2)),
                0)::DOUBLE AS total_revenue
FROM (
    SELECT "order", customer, unnest(items) AS item
    FROM (FROM loaded_documents UNION ALL FROM store ANTI JOIN loaded_documents USING (_id))
)
GROUP BY ALL
