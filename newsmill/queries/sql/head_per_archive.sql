-- The first 100 pages of each archive.
SELECT page_id, archive_name, record_idx,
       CAST(row_number() OVER (PARTITION BY archive_name ORDER BY record_idx, page_id) AS INTEGER)
         AS page_no,
       url, html
FROM (SELECT DISTINCT * FROM stored_pages)
QUALIFY page_no <= 100
