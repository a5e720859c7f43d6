-- Ids of one person: every pair of ids whose lines agree in two traits, followed through all others.
WITH RECURSIVE lines AS @report(ingest_staff_extract),
traits AS (
  SELECT DISTINCT employee_id AS id, nullif(lower(email), 'null') AS email, nullif(lower(phone_number), 'null') AS phone,
         CASE WHEN lower(first_name) <> 'null' AND lower(last_name) <> 'null' THEN (lower(first_name), lower(last_name)) END AS name, hire_date AS hired
  FROM lines WHERE employee_id IS NOT NULL
),
links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM traits a JOIN traits b ON a.email = b.email AND (a.phone = b.phone OR a.name = b.name OR a.hired = b.hired)
  UNION SELECT a.id, b.id FROM traits a JOIN traits b ON a.phone = b.phone AND (a.name = b.name OR a.hired = b.hired)
  UNION SELECT a.id, b.id FROM traits a JOIN traits b ON a.name = b.name AND a.hired = b.hired
  UNION SELECT id, id FROM traits
),
reached AS (
  SELECT a AS id, b AS other FROM links
  UNION SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
)
SELECT id AS employee_id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY id
