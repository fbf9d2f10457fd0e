-- The entry of each labelled page that the format can hold.
-- uses: merge_labels
SELECT page_id, archive_name,
       concat_ws(chr(10), coalesce(url, ''), label, strlen(html), html, '', '') AS entry
FROM (SELECT DISTINCT * FROM stored_pages) JOIN merge_labels USING (page_id)
WHERE html IS NOT NULL AND NOT contains(coalesce(url, ''), chr(10))
