"""End-to-end jobs that read input files, write outputs and report metrics as they run."""
