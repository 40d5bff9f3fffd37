"""Structured Streaming jobs.

Each job is a function of ``(spark, input_dir, output_dir)``. It processes the files added to its
input table since the last run with the same ``output_dir``, updates its outputs and returns the
current result. Jobs can therefore run on any schedule and be safely interrupted at any time.

Watermarks are not used because rows can arrive months late and must never be dropped.
"""
