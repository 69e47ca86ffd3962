-- The runs that count as covering their dates.
SELECT * FROM load_runs
