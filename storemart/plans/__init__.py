"""The models: staging, intermediate, marts, data-quality reports, analytics,
incremental event loads, the nightly build, and their SQL statements."""
