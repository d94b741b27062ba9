SELECT * FROM region_mom_growth
