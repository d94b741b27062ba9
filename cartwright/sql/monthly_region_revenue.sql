SELECT * FROM monthly_region_revenue
