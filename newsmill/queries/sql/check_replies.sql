-- The outcome of each batch that was sent.
-- uses: parsed_replies
SELECT batch_id, sent, len(answers) AS answered,
       CASE WHEN reply_body IS NULL THEN 'no_reply'
            WHEN answers IS NULL THEN 'bad_body'
            WHEN len(answers) <> sent THEN 'wrong_count'
            ELSE 'ok' END AS outcome
FROM (SELECT batch_id, count(DISTINCT slot) AS sent FROM batch_items GROUP BY 1)
LEFT JOIN parsed_replies USING (batch_id)
