WITH planned AS (
-- include subsystem_transfer_plan
),
-- include definitions
, families AS (
    SELECT DISTINCT subsystem, obj_name AS base_name, [obj_name, 'fn_' || obj_name] || companions AS family FROM planned
), members AS (
    SELECT subsystem, base_name, generate_subscripts(family, 1)::INT - 1 AS member_no, unnest(family) AS obj_name
    FROM families
)
SELECT members.*, obj_kind,
       if(obj_kind = 'function', regexp_replace(definition_text, '(?i)^\s*CREATE\s+FUNCTION\b', 'CREATE OR REPLACE FUNCTION'),
          if(ends_with(obj_name, '_ext'),
             e'-- REVIEW: external at the source; the catalog lacks its location and format, so this is a plain table\n', '')
          || format(e'DROP TABLE IF EXISTS ods.{0} CASCADE;\nCREATE TABLE ods.{0} (\n{1}\n);', obj_name, definition_text))
           AS statement
FROM members JOIN definitions USING (obj_name)
WHERE schema_name = 'ods' AND (obj_kind = 'function') = (member_no = 1)
