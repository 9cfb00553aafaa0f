"""Read-only queries over the medallion layers: dashboards, audits and fleet analytics."""
