"""DataFrame transformations shared by the reports, models and jobs."""
