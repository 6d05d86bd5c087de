SELECT * FROM distributor_summary ORDER BY year DESC, month DESC, total_revenue_ngn DESC
