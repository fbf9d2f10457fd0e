-- The raw pages, each on one line.
SELECT page_id, url, regexp_replace(line, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS html
FROM (SELECT *, regexp_replace(html, '[\t\n\f\r ]+', ' ', 'g') AS line FROM raw_pages)
