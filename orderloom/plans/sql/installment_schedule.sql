SELECT (purchase_month + to_months(step::INTEGER))::DATE AS due_month, payment_type,
       count(*) AS installments, sum(part) AS amount_due,
       sum(if(step > 0, part, 0)) AS deferred_amount
FROM (
    SELECT purchase_month, payment_type, paid::DOUBLE / greatest(payment_installments, 1) AS part,
           unnest(range(greatest(payment_installments, 1))) AS step
    FROM payment_facts WHERE payment_value IS NOT NULL AND purchase_month IS NOT NULL
)
GROUP BY 1, 2
