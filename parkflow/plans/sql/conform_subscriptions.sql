-- Newsletter sign-ups as CRM subscriptions; rows without email are rejected.
SELECT id AS source_id,
  CASE WHEN e IS NULL THEN 'rejected' ELSE 'ok' END AS status,
  CASE WHEN e IS NOT NULL THEN 'News Letter #' || id END AS name,
  e AS email,
  CASE WHEN e IS NOT NULL THEN active END AS active,
  CASE WHEN e IS NOT NULL THEN nullif(trim(first_name), '') END AS first_name,
  CASE WHEN e IS NOT NULL THEN nullif(trim(last_name), '') END AS last_name,
  CASE WHEN e IS NOT NULL THEN nullif(trim(category), '') END AS category,
  CASE WHEN e IS NOT NULL THEN created_on END AS created_on
FROM (SELECT *, nullif(lower(trim(email)), '') AS e FROM subscription)
