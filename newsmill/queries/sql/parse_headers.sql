-- One row per record and header name. The last line of a name wins.
SELECT archive_name, record_idx,
       regexp_replace(name, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS header_name,
       regexp_replace(arg_max(value, n), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')
         AS header_value
FROM (
  SELECT *, split_part(line, ':', 1) AS name, substr(line, instr(line, ':') + 1) AS value
  FROM (
    SELECT archive_name, record_idx,
           unnest(header_lines) AS line, generate_subscripts(header_lines, 1) AS n
    FROM warc_records
  )
  WHERE contains(line, ':')
)
GROUP BY 1, 2, 3
