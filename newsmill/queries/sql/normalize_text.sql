-- The documents with Unicode white space collapsed and trimmed.
SELECT doc_id, trim(regexp_replace(text, '[\t-\r\x85\p{Z}]+', ' ', 'g'), ' ') AS text FROM documents
