WITH
-- include migrated_columns
SELECT obj_id, col_no, c.col_name, c.col_type AS old_type, new_type, new_rule FROM migrated
