-- New category codes (case ignored; NEWS, KIDS and MEMBERS are known), each
-- written and described as on its newest row.
WITH c AS (
  SELECT nullif(trim(category), '') AS code, created_on, id, source, campaign, store_id FROM subscription
), f AS (
  SELECT *, row_number() OVER (PARTITION BY lower(code) ORDER BY created_on DESC, id DESC) AS rn
  FROM c WHERE code IS NOT NULL AND lower(code) NOT IN ('news', 'kids', 'members')
)
SELECT lower(code) AS code_key, code,
       coalesce(source, '') || '-' || coalesce(campaign, '') || '-' || coalesce(CAST(store_id AS VARCHAR), '')
         AS description
FROM f WHERE rn = 1
