SELECT * FROM region_monthly_rank
