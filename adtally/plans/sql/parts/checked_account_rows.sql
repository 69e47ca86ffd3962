-- Every raw account row with its faulty columns.
-- uses: raw_account_rows
SELECT *,
    concat_ws(',',
        if(date_start ~ '^ *\d{4}-\d\d-\d\d *$' AND year(try_cast(date_start AS date)) > 0, NULL, 'date_start'),
        if(date_stop ~ '^ *\d{4}-\d\d-\d\d *$' AND year(try_cast(date_stop AS date)) > 0, NULL, 'date_stop'),
        if(frequency <> '' AND frequency !~ '^ *[-+]?\d{1,12}(\.\d+)? *$', 'frequency', NULL),
        if(impressions <> '' AND impressions !~ '^ *[-+]?\d{1,12} *$', 'impressions', NULL),
        if(reach <> '' AND reach !~ '^ *[-+]?\d{1,12} *$', 'reach', NULL)
    ) AS bad_fields
FROM raw_account_rows
