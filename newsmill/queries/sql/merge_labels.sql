-- Each page's latest label.
-- uses: attach_answers
SELECT page_id, label, batch_id
FROM attach_answers JOIN parsed_replies USING (batch_id)
QUALIFY row_number() OVER (
  PARTITION BY page_id ORDER BY answered_at DESC, batch_id DESC, slot DESC) = 1
