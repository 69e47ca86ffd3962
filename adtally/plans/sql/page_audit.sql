-- uses: audited_reports
SELECT * EXCLUDE (report) FROM audited_reports WHERE report = 'ad'
