SELECT parent.obj_id, parent.schema_name, parent.obj_name,
       CASE parent.partition_kind WHEN 'r' THEN 'range' WHEN 'l' THEN 'list' WHEN 'h' THEN 'hash' END AS scheme,
       count(child.obj_id) AS n_children, coalesce(sum(child.size_bytes), 0)::BIGINT AS total_bytes
FROM warehouse_objects AS parent
LEFT JOIN warehouse_objects AS child ON child.parent_id = parent.obj_id
WHERE parent.partition_kind IS NOT NULL
GROUP BY ALL
