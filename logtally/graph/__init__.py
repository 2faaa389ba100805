"""Iterative algorithms on edge tables with non-null ``source`` and ``target`` columns.

Each step is a join followed by an aggregation. Skew from high-degree nodes is handled by partial
aggregation and ``lookup_join``. Checkpointing to shared storage every few steps truncates the
lineage, so losing an executor only requires recomputing from the last checkpoint.
"""
