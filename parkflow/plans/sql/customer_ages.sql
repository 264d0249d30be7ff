-- Age on 2024-12-31 from the greatest DateOfBirth value of each customer, read as
-- yyyy-MM-dd or MM/dd/yyyy (1900-01-01 as none), counted on a calendar from year 1.
WITH dob AS (
  SELECT entity_id AS customer_id, max(value) AS v FROM customer_attribute
  WHERE key_group = 'Customer' AND key = 'DateOfBirth' GROUP BY entity_id
), parsed AS (
  SELECT customer_id,
         CASE WHEN regexp_full_match(trim(v), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(v), '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(trim(v), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(v), '%m/%d/%Y') AS DATE) END AS d
  FROM dob
), born AS (
  SELECT customer_id, CASE WHEN d <> DATE '1900-01-01' THEN d END AS birth_date FROM parsed
)
SELECT customer_id, birth_date,
       CASE WHEN DATE '2024-12-31' - birth_date >= 0
            THEN CAST(year(DATE '0001-01-01' + CAST(DATE '2024-12-31' - birth_date AS INTEGER)) - 1 AS INTEGER) END AS age
FROM born
