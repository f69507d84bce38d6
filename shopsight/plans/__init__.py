"""Ready-to-run queries and jobs: each reads named tables from a folder and returns a DataFrame."""
