"""Structured Streaming jobs.

Each job stores its table and checkpoint in a dedicated folder, so restarting with the same folder
resumes exactly where it stopped. No job uses a watermark, so late rows are always processed.
"""
