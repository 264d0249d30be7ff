-- Flattened audit values rendered for reading by column type.
WITH t AS (
  SELECT DISTINCT a.audit_guid, a.entity, a.old_values, a.new_values, CAST(trim(tok) AS INTEGER) AS column_number
  FROM audit_entry a, unnest(string_split(coalesce(a.mask, ''), ',')) AS u(tok)
  WHERE a.entity IN ('contact', 'salesorder', 'product', 'incident', 'email', 'eventstock')
    AND regexp_full_match(trim(tok), '[+-]?[0-9]+') AND try_cast(trim(tok) AS INTEGER) IS NOT NULL
), cols AS (SELECT DISTINCT entity, number, name, type FROM audit_column),
v AS (
  SELECT t.audit_guid, t.column_number, c.type,
         CASE WHEN c.name IS NOT NULL THEN t.old_values[c.name] END AS o,
         CASE WHEN c.name IS NOT NULL THEN t.new_values[c.name] END AS n
  FROM t LEFT JOIN cols c ON c.entity = t.entity AND c.number = t.column_number
)
SELECT audit_guid, column_number, type,
  CASE WHEN o IS NULL THEN (CASE WHEN type = 'partylist' THEN '' ELSE 'NULL' END)
       WHEN type = 'money' THEN coalesce(CAST(CAST(round(TRY_CAST(trim(o) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR), o)
       WHEN type = 'boolean' THEN CASE WHEN o = 'True' THEN 'Yes' WHEN o = 'False' THEN 'No' ELSE o END
       WHEN type = 'lookup' THEN split_part(o, ',', 1)
       WHEN type = 'partylist' THEN array_to_string(list_transform(string_split(o, ';'), lambda x: x || ','), '')
       ELSE o END AS old_text,
  CASE WHEN n IS NULL THEN (CASE WHEN type = 'partylist' THEN '' ELSE 'NULL' END)
       WHEN type = 'money' THEN coalesce(CAST(CAST(round(TRY_CAST(trim(n) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR), n)
       WHEN type = 'boolean' THEN CASE WHEN n = 'True' THEN 'Yes' WHEN n = 'False' THEN 'No' ELSE n END
       WHEN type = 'lookup' THEN split_part(n, ',', 1)
       WHEN type = 'partylist' THEN array_to_string(list_transform(string_split(n, ';'), lambda x: x || ','), '')
       ELSE n END AS new_text
FROM v
