-- The confusion matrix of human verdicts and model labels.
-- uses: merge_labels
SELECT verdict, label AS model_label,
       count(page_id) AS pages,
       pages / nullif(sum(pages) OVER (PARTITION BY verdict), 0) AS share_of_verdict,
       pages / nullif(sum(pages) OVER (PARTITION BY label), 0) AS share_of_model
FROM (
  SELECT verdict, unnest(['article', 'error', 'unknown']) AS label
  FROM (SELECT unnest(['article', 'error', 'unknown']) AS verdict)
)
LEFT JOIN (
  SELECT page_id, label, first(review_label ORDER BY reviewed_at DESC, review_label) AS verdict
  FROM page_labels JOIN merge_labels USING (page_id)
  WHERE review_label IN ('article', 'error', 'unknown')
  GROUP BY 1, 2
) USING (verdict, label)
GROUP BY 1, 2
