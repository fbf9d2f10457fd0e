-- The distinct replies, with their answers if these are an array of strings in strict JSON.
-- DuckDB also accepts trailing commas, NaN and Infinity, so those are looked for outside strings.
SELECT batch_id, reply_body, answered_at,
       CASE WHEN json_type(body, '$.answers') = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(body, '$.answers[*]'))
            THEN json_extract_string(body, '$.answers[*]') END AS answers
FROM (
  SELECT *, CASE WHEN json_valid(reply_body) AND NOT regexp_matches(bare, '(?i),\s*[]}]|nan|inf')
                 THEN reply_body END AS body
  FROM (
    SELECT DISTINCT *, regexp_replace(reply_body, '"([^"\\]|\\.)*"', '0', 'g') AS bare
    FROM model_replies
  )
)
