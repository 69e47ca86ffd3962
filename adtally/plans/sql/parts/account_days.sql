-- The stored account facts with their month.
SELECT *, strftime(date_start, '%Y-%m') AS month_year FROM stored_account_days
