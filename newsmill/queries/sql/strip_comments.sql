-- The raw pages without comment spans.
SELECT page_id, url, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS html FROM raw_pages
