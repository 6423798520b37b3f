WITH stages AS (
    SELECT 'exported' AS stage, count(*) AS item_rows, sum(revenue) AS revenue FROM priced_items
    UNION ALL
    SELECT 'lost', count(*), sum(revenue) FROM priced_items ANTI JOIN typed_orders USING (order_id)
    UNION ALL
    SELECT 'added', coalesce(sum(extra), 0)::BIGINT, sum(extra * revenue)
    FROM priced_items
    JOIN (SELECT product_id, count(*) - 1 AS extra FROM typed_products GROUP BY 1)
        USING (product_id)
    SEMI JOIN typed_orders USING (order_id)
    UNION ALL
    SELECT 'stored', count(*), sum(revenue)
    FROM categorized_items SEMI JOIN typed_orders USING (order_id)
)
SELECT stage, item_rows, coalesce(revenue, 0)::DOUBLE AS revenue FROM stages
