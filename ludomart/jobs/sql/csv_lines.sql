-- The non-blank lines of the export files with their fields. An open quote ends with its field.
WITH split AS (
    SELECT
        file_id,
        string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
    FROM export_files
), numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
)
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AS is_sound,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), ltrim(f, '"')), '')
    ) AS fields
FROM numbered
WHERE NOT regexp_full_match(line, '[\x00-\x20]*')
