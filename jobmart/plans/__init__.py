"""End-to-end jobs for data loading, report export and feed profiling."""
