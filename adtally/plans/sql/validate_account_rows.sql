-- uses: checked_account_rows
SELECT run_id, page, pos, request_account_id, bad_fields FROM checked_account_rows WHERE bad_fields <> ''
