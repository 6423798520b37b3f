missing_tokens AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']
),
time_pattern AS (
    SELECT '([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d'
        || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?)?'
),

-- The export and the change feed, typed, with missing values as null.
typed_orders AS (
    SELECT if(list_contains((FROM missing_tokens), COLUMNS('_id$|status')),
              NULL, COLUMNS('_id$|status')),
           if(regexp_full_match(COLUMNS('stamp$|_at$|date$'), (FROM time_pattern)),
              try_cast(COLUMNS('stamp$|_at$|date$') AS TIMESTAMP), NULL)
    FROM raw_orders
),
typed_updates AS (
    SELECT DISTINCT update_id, changed_at, sent_at,
           if(list_contains((FROM missing_tokens), COLUMNS('r_id$|status')),
              NULL, COLUMNS('r_id$|status')),
           if(regexp_full_match(COLUMNS('stamp$|approved_at|date$'), (FROM time_pattern)),
              try_cast(COLUMNS('stamp$|approved_at|date$') AS TIMESTAMP), NULL)
    FROM order_updates
),
typed_items AS (
    SELECT if(list_contains((FROM missing_tokens), COLUMNS('order_id|product_id')),
              NULL, COLUMNS('order_id|product_id')),
           order_item_id,
           if(isfinite(COLUMNS('price|freight')), COLUMNS('price|freight'), NULL)
    FROM raw_order_items
),
typed_payments AS (
    SELECT if(list_contains((FROM missing_tokens), COLUMNS('order_id|type')),
              NULL, COLUMNS('order_id|type')),
           payment_sequential, payment_installments,
           if(isfinite(payment_value), payment_value, NULL) AS payment_value
    FROM raw_payments
),
typed_customers AS (
    SELECT if(list_contains((FROM missing_tokens), COLUMNS('_id$|city|state')),
              NULL, COLUMNS('_id$|city|state')),
           if(regexp_full_match(customer_zip_code_prefix, '[0-9]{1,9}'),
              try_cast(customer_zip_code_prefix AS INTEGER), NULL) AS customer_zip_code_prefix
    FROM raw_customers
),
typed_products AS (
    SELECT if(list_contains((FROM missing_tokens), COLUMNS('_id$|name|description')),
              NULL, COLUMNS('_id$|name|description')),
           product_weight_g
    FROM raw_products
),

-- Steps from the export to documents. Amounts pass through text so that 1.005 is a half cent.
priced_items AS (
    SELECT *, price::TEXT::DECIMAL(18, 2) + freight_value::TEXT::DECIMAL(18, 2) AS revenue
    FROM typed_items
),
categorized_items AS (
    SELECT priced_items.*, coalesce(product_category_name, 'unknown') AS product_category
    FROM priced_items LEFT JOIN typed_products USING (product_id)
),
current_categories AS (
    SELECT product_id, min(product_category_name) AS current_category
    FROM typed_products GROUP BY product_id
),
normal_customers AS (
    SELECT customer_id, customer_unique_id AS unique_id,
           customer_zip_code_prefix AS zip_code_prefix,
           array_to_string([
               upper(run[1]) || lower(run[2:]) FOR run
               IN regexp_extract_all(customer_city, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
           ], '') AS city,
           upper(customer_state) AS state
    FROM typed_customers
),
offered_documents AS (
    SELECT order_id AS _id,
           {status: order_status, purchase_timestamp: order_purchase_timestamp,
            approved_at: order_approved_at, delivered_customer_date: order_delivered_customer_date,
            estimated_delivery_date: order_estimated_delivery_date} AS "order",
           struct_pack(id := customer_id, unique_id := unique_id,
                       zip_code_prefix := zip_code_prefix, city := city,
                       state := state) AS customer,
           coalesce(items, []) AS items,
           coalesce(payments, []) AS payments
    FROM typed_orders
    LEFT JOIN normal_customers USING (customer_id)
    LEFT JOIN (
        SELECT order_id,
               list(struct_pack(order_item_id, product_id, product_category, price, freight_value)
                    ORDER BY order_item_id, product_id NULLS FIRST, product_category,
                             price NULLS FIRST, freight_value NULLS FIRST) AS items
        FROM categorized_items GROUP BY order_id
    ) USING (order_id)
    LEFT JOIN (
        SELECT order_id,
               list(struct_pack(payment_sequential, payment_type, payment_installments,
                                payment_value)
                    ORDER BY payment_sequential, payment_type NULLS FIRST, payment_installments,
                             payment_value NULLS FIRST) AS payments
        FROM typed_payments GROUP BY order_id
    ) USING (order_id)
),
loaded_documents AS (
    FROM offered_documents WHERE _id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY _id
        ORDER BY "order".status NULLS FIRST, "order".purchase_timestamp NULLS FIRST,
                 "order".approved_at NULLS FIRST, "order".delivered_customer_date NULLS FIRST,
                 "order".estimated_delivery_date NULLS FIRST, customer.id NULLS FIRST,
                 customer.unique_id NULLS FIRST, customer.zip_code_prefix NULLS FIRST,
                 customer.city NULLS FIRST, customer.state NULLS FIRST)
),

-- The store, as documents and as flat rows.
store AS (
    SELECT _id, "order", customer,
           [struct_update(i, price := if(isfinite(i.price), i.price, NULL),
                          freight_value := if(isfinite(i.freight_value), i.freight_value, NULL))
            FOR i IN items] AS items,
           [struct_update(p, payment_value := if(isfinite(p.payment_value), p.payment_value, NULL))
            FOR p IN payments] AS payments
    FROM $documents
),
order_facts AS (
    SELECT _id, unnest("order"), unnest(customer), items, payments,
           date_trunc('month', "order".purchase_timestamp)::DATE AS purchase_month,
           date_diff('microsecond', "order".estimated_delivery_date,
                     "order".delivered_customer_date)
               / 86400e6 AS delay,
           coalesce(list_sum([i.price::TEXT::DECIMAL(18, 2) + i.freight_value::TEXT::DECIMAL(18, 2)
                              FOR i IN items]), 0) AS order_revenue
    FROM store
),
item_facts AS (
    SELECT *, coalesce(price::TEXT::DECIMAL(18, 2) + freight_value::TEXT::DECIMAL(18, 2), 0)
               AS revenue
    FROM (SELECT * EXCLUDE (items, payments), unnest(items, recursive := true),
                 generate_subscripts(items, 1)::INTEGER - 1 AS item_index
          FROM order_facts)
),
payment_facts AS (
    SELECT *, coalesce(payment_value::TEXT::DECIMAL(18, 2), 0) AS paid
    FROM (SELECT * EXCLUDE (items, payments), unnest(payments, recursive := true) FROM order_facts)
),
person_orders AS (
    FROM order_facts WHERE unique_id IS NOT NULL AND purchase_timestamp IS NOT NULL
)
