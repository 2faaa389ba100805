"""Batch jobs that read log folders and maintain stored tables."""
