-- Records and content bytes per archive and record type.
-- uses: typed_records
SELECT archive_name, warc_type,
       count(*) AS records,
       count(*) - count(content) AS null_contents,
       CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS content_bytes,
       coalesce(max(octet_length(content)), 0) AS largest_bytes
FROM typed_records
GROUP BY 1, 2
