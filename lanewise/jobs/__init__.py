"""Batch jobs. Each reads DataFrames, writes tables under an output folder and is safe to rerun."""
