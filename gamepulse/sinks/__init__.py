"""Writers: CSV exports for the dashboard and stored tables kept up to date."""
