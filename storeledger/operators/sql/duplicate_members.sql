, form AS (
  SELECT customer_id, regexp_replace(trim(lower(typed_name), ' '), ' +', ' ', 'g') AS name, NULLIF(postcode, '') AS postcode,
         NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone, CAST(COALESCE(
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(birth_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(birth_date, '%d/%m/%Y') END) AS DATE) AS born
  FROM member_forms
),
agreeing AS (
  SELECT a.customer_id AS a, b.customer_id AS b, a.name AS x, b.name AS y FROM form a JOIN form b ON a.born = b.born AND a.phone = b.phone
  UNION SELECT a.customer_id, b.customer_id, a.name, b.name FROM form a JOIN form b ON a.born = b.born AND a.postcode = b.postcode
  UNION SELECT a.customer_id, b.customer_id, a.name, b.name FROM form a JOIN form b ON a.phone = b.phone AND a.postcode = b.postcode
),
-- Edits are counted on letters, not on bytes: each letter beyond ASCII becomes one ASCII sign.
match AS MATERIALIZED (
  SELECT a, b FROM agreeing
  WHERE a <> b AND x <> '' AND y <> ''
    AND levenshtein(translate(x, 'åéèêëïîñöøõüúýçğşß', '0123456789#$%&*+=~'), translate(y, 'åéèêëïîñöøõüúýçğşß', '0123456789#$%&*+=~')) <= 2
),
reached AS (
  SELECT a AS customer_id, b AS other FROM match
  UNION
  SELECT r.customer_id, m.b FROM reached r JOIN match m ON r.other = m.a
)
SELECT customer_id, MIN(other) AS group_id, COUNT(*) AS group_size FROM reached GROUP BY customer_id
