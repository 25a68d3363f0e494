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
), judged AS (
    SELECT row_no, country,
           CASE WHEN has_null THEN 'null_value'
                WHEN signup_at IS NULL THEN 'bad_time'
                WHEN email IN (SELECT email FROM shop_customers) THEN 'email_taken'
                WHEN row_no > min(row_no) FILTER (NOT has_null AND signup_at IS NOT NULL)
                              OVER (PARTITION BY email) THEN 'email_taken'
                ELSE 'accepted' END AS outcome
    FROM signups
)
SELECT row_no, outcome,
       CASE WHEN outcome = 'accepted'
            THEN (SELECT coalesce(max(id), 0) FROM shop_customers)
                 + row_number() OVER (PARTITION BY outcome ORDER BY row_no) END AS customer_id,
       country
FROM judged
