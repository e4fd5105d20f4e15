-- Each target table checked against the fields a load offers and the naming rule.
WITH offered(field_key, field_type, field_nullable) AS (
  VALUES ('name', 'STRING', true), ('planet', 'STRING', true), ('galaxy', 'STRING', true),
         ('flinked_at', 'BIGINT', false), ('ase_internal_valid', 'BOOLEAN', true),
         ('ase_internal_errors', 'ARRAY<STRING>', true), ('ase_internal_schemaname', 'STRING', true),
         ('ase_internal_schemaversion', 'INT', true), ('ase_internal_timestamp', 'STRING', true)
),
c AS (SELECT DISTINCT table_name, ordinal, column_name, upper(data_type) AS data_type, nullable FROM target_columns),
j AS (
  SELECT c.*, o.field_key, o.field_type, o.field_nullable,
         NOT regexp_full_match(c.column_name, '[A-Za-z0-9_]+') AS bad_name,
         o.field_key IS NOT NULL AND NOT (
           o.field_type = c.data_type
           OR (o.field_type = 'INT' AND c.data_type IN ('BIGINT', 'DOUBLE'))
         ) AS bad_type,
         NOT c.nullable AND (o.field_key IS NULL OR o.field_nullable) AS bad_null
  FROM c LEFT JOIN offered o ON lower(c.column_name) = o.field_key
),
a AS (
  SELECT table_name, bool_or(bad_name) AS bn, bool_or(bad_type) AS bt, bool_or(bad_null) AS bnl,
         CAST(count(field_key) AS INTEGER) AS matched
  FROM j GROUP BY table_name
)
SELECT table_name,
       NOT (bn OR bt OR bnl) AS usable,
       CASE WHEN bn THEN 'bad_name' WHEN bt THEN 'type' WHEN bnl THEN 'not_null' END AS reason,
       matched
FROM a
