-- Mailing-list member records per normalized email, keyed by its MD5.
WITH s AS (
  SELECT nullif(lower(trim(email)), '') AS email, active, created_on, id,
         upper(nullif(trim(category), '')) AS category,
         nullif(trim(first_name), '') AS first_name, nullif(trim(last_name), '') AS last_name,
         nullif(trim(source), '') AS source, nullif(trim(campaign), '') AS campaign
  FROM subscription
)
SELECT md5(email) AS member_key, email,
       CASE WHEN bool_or(active) THEN 'subscribed' ELSE 'unsubscribed' END AS status,
       coalesce(array_to_string(list_sort(list(DISTINCT category) FILTER (WHERE active AND category IS NOT NULL)), ','), '')
         AS tags,
       first(first_name ORDER BY created_on DESC, id DESC) FILTER (WHERE first_name IS NOT NULL) AS first_name,
       first(last_name ORDER BY created_on DESC, id DESC) FILTER (WHERE last_name IS NOT NULL) AS last_name,
       first(source ORDER BY created_on DESC, id DESC) FILTER (WHERE source IS NOT NULL) AS source,
       first(campaign ORDER BY created_on DESC, id DESC) FILTER (WHERE campaign IS NOT NULL) AS campaign,
       CAST(min(created_on) AS DATE) AS signup_date
FROM s WHERE email IS NOT NULL
GROUP BY email
