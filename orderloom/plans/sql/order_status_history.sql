WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS place,
           place - row_number() OVER (PARTITION BY order_id, order_status
                                      ORDER BY changed_at, update_id) AS island
    FROM typed_updates WHERE order_id IS NOT NULL
), periods AS (
    SELECT order_id, order_status, min(place) AS place, min(changed_at) AS valid_from,
           count(*) AS changes
    FROM islands GROUP BY order_id, order_status, island
)
SELECT order_id, (row_number() OVER history)::INTEGER AS period_no, order_status AS status,
       valid_from, lead(valid_from) OVER history AS valid_to, changes,
       epoch(valid_to - valid_from) / 3600 AS hours
FROM periods
WINDOW history AS (PARTITION BY order_id ORDER BY place)
