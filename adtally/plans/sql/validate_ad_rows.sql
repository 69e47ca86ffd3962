-- uses: checked_ad_rows
SELECT run_id, page, pos, request_account_id, ad_id, bad_fields FROM checked_ad_rows WHERE bad_fields <> ''
