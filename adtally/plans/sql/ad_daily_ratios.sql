-- uses: rated_rows
SELECT run_id, page, pos, cvr, cpa, roas, hook_rate, hold_rate, cost_per_hook FROM rated_rows WHERE id IS NULL
