"""Table jobs and reports: staging, intermediate rules, marts, analytics, customer metrics,
data-quality checks and governance."""
