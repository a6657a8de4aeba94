"""Page parsing, record validation and data profiling for the raw feed."""
