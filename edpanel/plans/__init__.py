"""End-to-end plans: trend reports, panel reports, release audits and refreshes."""
