"""Reports on request logs, each implemented as a DataFrame transformation."""
