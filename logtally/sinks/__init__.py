"""Writers for reports and tables."""
