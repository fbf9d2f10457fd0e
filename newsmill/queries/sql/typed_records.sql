-- The distinct records with their type and URL.
-- uses: parse_headers
SELECT archive_name, record_idx, content,
       coalesce(max(header_value) FILTER (header_name = 'WARC-Type'), '') AS warc_type,
       coalesce(max(header_value) FILTER (header_name = 'WARC-Target-URI'), '') AS url
FROM warc_records LEFT JOIN parse_headers USING (archive_name, record_idx)
GROUP BY 1, 2, 3
