-- The response records, each with its URL.
-- uses: typed_records
SELECT archive_name, record_idx, url, content FROM typed_records WHERE warc_type = 'response'
