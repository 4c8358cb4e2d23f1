-- Reference SQL (DuckDB) for activity_financials; runs after the shared CTE chain.
SELECT activity_id, sum(bookings) AS bookings, sum(net_revenue) AS net_revenue, sum(margin) AS margin
FROM financials WHERE ds >= '2025-01-01' GROUP BY activity_id
