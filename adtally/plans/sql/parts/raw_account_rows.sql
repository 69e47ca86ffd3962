-- The account feed without repeated rows.
SELECT DISTINCT ON (run_id, page, pos) * FROM account_feed
