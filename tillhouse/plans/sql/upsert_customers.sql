WITH signups AS (
    SELECT row_no, name, email, city, if(country_given, country, 'Estonia') AS country,
           name IS NULL OR email IS NULL OR city IS NULL OR created_at IS NULL
               OR (country_given AND i.country IS NULL) AS has_null,
           CASE WHEN regexp_full_match(
                         created_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}Z')
                     AND created_at >= '0001'
                THEN try_cast(left(created_at, 23) AS TIMESTAMP) AT TIME ZONE 'UTC'
           END AS signup_at
    FROM incoming_customers i
), winners AS (
    SELECT * FROM signups
    WHERE NOT has_null AND signup_at IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY email)
)
SELECT c.id, coalesce(w.name, c.name) AS name, c.email, coalesce(w.city, c.city) AS city,
       coalesce(w.country, c.country) AS country, c.created_at,
       if(w.name <> c.name OR w.city <> c.city OR w.country <> c.country, 'updated', 'unchanged')
           AS action
FROM shop_customers c
LEFT JOIN winners w USING (email)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY row_no),
       name, email, city, country, signup_at, 'inserted'
FROM winners
WHERE email NOT IN (SELECT email FROM shop_customers)
