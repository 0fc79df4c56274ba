"""Schema conformance, quarantine and data profiling for the providers' landing tables."""
