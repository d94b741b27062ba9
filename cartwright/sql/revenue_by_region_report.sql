SELECT m.region, m.order_year, m.order_month, m.monthly_revenue, g.prev_month_revenue, g.mom_growth_pct,
       r.region_revenue_rank, m.total_orders, m.total_items, m.unique_customers
FROM monthly_region_revenue m
JOIN region_mom_growth g
  ON g.region IS NOT DISTINCT FROM m.region AND g.order_year IS NOT DISTINCT FROM m.order_year
 AND g.order_month IS NOT DISTINCT FROM m.order_month
JOIN region_monthly_rank r
  ON r.region IS NOT DISTINCT FROM m.region AND r.order_year IS NOT DISTINCT FROM m.order_year
 AND r.order_month IS NOT DISTINCT FROM m.order_month
ORDER BY m.order_year DESC, m.order_month DESC, r.region_revenue_rank
