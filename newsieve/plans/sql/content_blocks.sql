SELECT *, coalesce(paragraph_no <= 5, false) AS scored
FROM (
    SELECT doc_id, block_no::INTEGER AS block_no, block.type, block.subtype, block.content,
           CASE WHEN block.subtype = 'paragraph'
                THEN row_number() OVER (PARTITION BY doc_id, block.subtype ORDER BY block_no)::INTEGER
           END AS paragraph_no
    FROM blocks
    WHERE block.content IS NOT NULL
)
