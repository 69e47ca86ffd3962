-- uses: scan_account_pages
SELECT * FROM scan_account_pages WHERE try_cast(date_start AS date) BETWEEN '2025-03-26' AND '2025-04-02'
