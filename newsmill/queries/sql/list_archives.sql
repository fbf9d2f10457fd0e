-- One row per month and listed archive, with what its name says.
SELECT crawl_year, crawl_month, archive_name, warc_path,
       name <> '' AS valid_name,
       TRY_CAST(name[9:12] AS INTEGER) AS name_year,
       TRY_CAST(name[13:14] AS INTEGER) AS name_month,
       regexp_replace(archive_name, '\.warc\.gz', '.wrc.gz') AS out_name
FROM (
  SELECT crawl_year, crawl_month, string_split(path, '/')[-1] AS archive_name,
         min(path) AS warc_path,
         regexp_extract(min(path), 'CC-NEWS-\d{14}-\d{5}\.warc\.gz') AS name
  FROM (
    SELECT *, regexp_replace(warc_path, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS path
    FROM manifest_lines
  )
  WHERE path <> ''
  GROUP BY 1, 2, 3
)
