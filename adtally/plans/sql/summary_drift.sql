-- uses: monthly_summary
WITH fresh_figures AS (
    FROM (SELECT month_year, columns(* EXCLUDE (month_year))::decimal(22, 4) FROM monthly_summary)
    UNPIVOT INCLUDE NULLS (fresh FOR measure IN (columns(* EXCLUDE (month_year))))
), stored_figures AS (
    FROM (SELECT month_year, columns(* EXCLUDE (id, month_year, updated_at))::decimal(22, 4) FROM stored_summary)
    UNPIVOT INCLUDE NULLS (stored FOR measure IN (columns(* EXCLUDE (month_year))))
)
SELECT month_year, measure, stored, fresh, stored_figures.measure IS NULL AS month_missing
FROM fresh_figures LEFT JOIN stored_figures USING (month_year, measure)
WHERE stored IS DISTINCT FROM fresh
