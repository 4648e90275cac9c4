"""Batch jobs that read raw inputs, write layered outputs and can rerun safely."""
