-- The validly named archives that are not in their month's ledger.
-- uses: list_archives, ledger_entries
SELECT crawl_year, crawl_month, archive_name, warc_path, out_name
FROM list_archives ANTI JOIN ledger_entries USING (crawl_year, crawl_month, out_name)
WHERE valid_name
