-- Per month, the archives by state and the bytes left to download.
-- uses: list_archives, pending_archives
SELECT crawl_year, crawl_month,
       count(*) AS listed,
       count(*) FILTER (NOT valid_name) AS bad_names,
       count(*) FILTER (valid_name) - count(p.warc_path) AS completed,
       count(p.warc_path) AS pending,
       count(size) AS fetchable,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS fetchable_bytes
FROM list_archives
LEFT JOIN pending_archives AS p USING (crawl_year, crawl_month, archive_name)
LEFT JOIN (
  SELECT warc_path, nullif(TRY_CAST(content_length AS BIGINT), 0) AS size
  FROM warc_files
  WHERE http_status = 200 AND regexp_full_match(content_length, '\d{1,18}')
) AS offers ON offers.warc_path = p.warc_path
GROUP BY 1, 2
