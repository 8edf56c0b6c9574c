-- The urls of the start lists, numbered in file and line order.
SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS pos,
    url, string_split(url, '/')[-1] AS category_code, file_path
FROM (SELECT *, trim(line, E' \t\r\n') AS url FROM start_url_lines)
WHERE line_no <> 1 AND url <> ''
