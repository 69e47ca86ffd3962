SELECT * FROM account_feed WHERE try_cast(date_start AS date) BETWEEN '2025-03-02' AND '2025-06-30'
