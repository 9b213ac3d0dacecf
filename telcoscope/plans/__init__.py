"""Business reports, KPIs, dashboard datasets and batch jobs over the subscriber tables."""
