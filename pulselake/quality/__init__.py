"""Data quality checks and audits for tracking deliveries and locating data loss."""
