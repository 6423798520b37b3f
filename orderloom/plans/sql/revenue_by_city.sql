SELECT state,
       nullif(trim(regexp_replace(strip_accents(lower(city)), '[^\p{L}\p{Nd}]+', ' ', 'g')), '')
           AS city_key,
       first(city ORDER BY n DESC, city) FILTER (city IS NOT NULL) AS city,
       count(city) AS spellings, sum(n)::BIGINT AS orders_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT state, city, count(*) AS n, sum(order_revenue) AS revenue
      FROM order_facts GROUP BY ALL)
GROUP BY 1, 2
