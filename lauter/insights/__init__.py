"""Gold tables for dashboards, maps and sales planning."""
