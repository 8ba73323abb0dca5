"""The attribution build: datasets, reports, diagnostics and jobs."""
