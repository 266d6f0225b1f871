SELECT id, change_id, changed_at, op = 'delete' AS deleted, CASE WHEN op = 'upsert' THEN title END AS title,
       count(DISTINCT change_id) OVER (PARTITION BY id) AS changes
FROM article_changes
WHERE id IS NOT NULL AND changed_at IS NOT NULL AND op IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
