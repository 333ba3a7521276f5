SELECT year_id, total_sales, na_sales, jp_sales, pal_sales, other_sales, critic_score, has_sales,
    has_score, is_approx_date, is_placeholder_img, checksum_sha256
FROM $flat
