SELECT _id, "order",
       if(active, customer, struct_update(customer, id := NULL, unique_id := NULL,
                                          zip_code_prefix := NULL, city := NULL)) AS customer,
       items, payments
FROM (
    SELECT *, bool_or("order".purchase_timestamp >= '2023-01-01') OVER (
        PARTITION BY customer.unique_id, if(customer.unique_id IS NULL, customer.id, NULL),
                     if(coalesce(customer.unique_id, customer.id) IS NULL, _id, NULL)) AS active
    FROM store
)
