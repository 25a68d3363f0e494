WITH parts AS (
    SELECT row_no, regexp_extract(
        created_at,
        '^((\d{4})-\d\d-\d\dT(\d\d):[0-5]\d:[0-5]\d(?:\.\d{3})?)(?:Z|([+-])(\d\d):([0-5]\d))$',
        ['clock', 'year', 'hour', 'sign', 'hours', 'minutes']) AS p
    FROM incoming_customers
), shifted AS (
    SELECT row_no, p,
           coalesce(try_cast(p.hours AS INT) * 60 + try_cast(p.minutes AS INT), 0) AS shift
    FROM parts
), instants AS (
    SELECT row_no,
           CASE WHEN p.year BETWEEN '1900' AND '2999' AND p.hour < '24' AND shift <= 14 * 60
                THEN try_cast(p.clock AS TIMESTAMP) + to_minutes(if(p.sign = '+', -shift, shift))
           END AS utc
    FROM shifted
)
SELECT row_no, utc IS NOT NULL AS readable, utc AT TIME ZONE 'UTC' AS signup_at,
       strftime(utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_text, utc::DATE AS signup_date
FROM instants
