-- Each site's pages by label.
-- uses: merge_labels
SELECT coalesce(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '') AS host,
       count(*) AS pages,
       count(*) FILTER (label = 'article') AS articles,
       count(*) FILTER (label = 'error') AS errors,
       count(*) FILTER (label = 'unknown') AS unknowns,
       count(*) - count(label) AS unlabelled,
       articles / nullif(count(label), 0) AS article_share
FROM (SELECT DISTINCT page_id, url FROM stored_pages) LEFT JOIN merge_labels USING (page_id)
GROUP BY 1
