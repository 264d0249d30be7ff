-- Audit records flattened to one row per changed column.
WITH t AS (
  SELECT DISTINCT a.audit_guid, a.object_guid, a.entity, a.action, a.user_name, a.created_on,
         a.old_values, a.new_values, CAST(trim(tok) AS INTEGER) AS column_number
  FROM audit_entry a, unnest(string_split(coalesce(a.mask, ''), ',')) AS u(tok)
  WHERE a.entity IN ('contact', 'salesorder', 'product', 'incident', 'email', 'eventstock')
    AND regexp_full_match(trim(tok), '[+-]?[0-9]+') AND try_cast(trim(tok) AS INTEGER) IS NOT NULL
), cols AS (SELECT DISTINCT entity, number, name, label FROM audit_column)
SELECT t.audit_guid, t.object_guid, t.entity, t.action, t.column_number,
       c.name AS attribute, c.label,
       CASE WHEN c.name IS NOT NULL THEN t.old_values[c.name] END AS old_value,
       CASE WHEN c.name IS NOT NULL THEN t.new_values[c.name] END AS new_value,
       t.user_name, t.created_on
FROM t LEFT JOIN cols c ON c.entity = t.entity AND c.number = t.column_number
