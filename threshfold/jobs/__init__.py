"""End-to-end jobs. Each takes its inputs, an output directory and settings, and publishes one run."""
