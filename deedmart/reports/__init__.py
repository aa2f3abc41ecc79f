"""Dashboard and operational reports: KPIs, detail rows, row-level security and run monitoring."""
