-- The distinct, trimmed, non-empty lines of each month's ledger.
SELECT DISTINCT crawl_year, crawl_month, line AS out_name
FROM (
  SELECT *, regexp_replace(out_name, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS line
  FROM completed_lines
)
WHERE line <> ''
