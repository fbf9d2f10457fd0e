-- The answer and label of each item of a sound batch.
-- uses: parsed_replies
SELECT *, coalesce(nullif(lower(regexp_extract(
         ' ' || regexp_replace(answer, '[^A-Za-z]', ' ', 'g') || ' ',
         '(?i) (article|error|unknown) ', 1)), ''), 'unknown') AS label
FROM (
  SELECT batch_id, slot, page_id, string_split(answers[place], 'Label:' || chr(10))[-1] AS answer
  FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY slot) AS place,
           count(*) OVER (PARTITION BY batch_id) AS sent
    FROM (SELECT DISTINCT batch_id, slot, page_id FROM batch_items)
  )
  JOIN parsed_replies USING (batch_id)
  WHERE len(answers) = sent
)
