SELECT
    n.title,
    n.platform_code,
    if(o.file_id IS NULL, 'insert', 'update') AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(
        ',',
        if(o.img IS DISTINCT FROM n.img, 'img', NULL),
        if(o.genre IS DISTINCT FROM n.genre, 'genre', NULL),
        if(o.publisher IS DISTINCT FROM n.publisher, 'publisher', NULL),
        if(o.developer IS DISTINCT FROM n.developer, 'developer', NULL),
        if(o.critic_score IS DISTINCT FROM n.critic_score, 'critic_score', NULL),
        if(o.total_sales IS DISTINCT FROM n.total_sales, 'total_sales', NULL),
        if(o.na_sales IS DISTINCT FROM n.na_sales, 'na_sales', NULL),
        if(o.jp_sales IS DISTINCT FROM n.jp_sales, 'jp_sales', NULL),
        if(o.pal_sales IS DISTINCT FROM n.pal_sales, 'pal_sales', NULL),
        if(o.other_sales IS DISTINCT FROM n.other_sales, 'other_sales', NULL),
        if(o.release_date IS DISTINCT FROM n.release_date, 'release_date', NULL),
        if(o.last_update IS DISTINCT FROM n.last_update, 'last_update', NULL)
    ) END AS changed_columns,
    o.total_sales AS old_sales,
    n.total_sales AS new_sales
FROM $silver_upsert n
LEFT JOIN $silver_build o
    ON n.title IS NOT DISTINCT FROM o.title AND n.platform_code IS NOT DISTINCT FROM o.platform_code
WHERE changed_columns IS DISTINCT FROM ''
