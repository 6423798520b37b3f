SELECT avg(delay) AS avg_delay FROM order_facts HAVING count(delay) > 0
