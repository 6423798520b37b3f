SELECT _id,
       CASE WHEN was._id IS NULL THEN 'inserted' WHEN sent._id IS NULL THEN 'kept'
            ELSE 'replaced' END AS "action",
       if("action" = 'replaced', concat_ws(',',
           if(was."order" IS DISTINCT FROM sent."order", 'order', NULL),
           if(was.customer IS DISTINCT FROM sent.customer, 'customer', NULL),
           if(was.items IS DISTINCT FROM sent.items, 'items', NULL),
           if(was.payments IS DISTINCT FROM sent.payments, 'payments', NULL)), NULL) AS changed,
       (coalesce(sent."order", was."order")).status AS status,
       len(coalesce(sent.items, was.items))::INTEGER AS items_count,
       len(coalesce(sent.payments, was.payments))::INTEGER AS payments_count
FROM store was FULL JOIN loaded_documents sent USING (_id)
