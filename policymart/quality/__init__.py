"""Data quality: rejection monitoring, profiling, drift detection and load validation."""
