"""Structured Streaming jobs.

Input rows can be duplicated, out of order or days late, and each must be counted exactly once. The jobs therefore
keep state in two places. Spark's state store holds bounded state: one row per code or connection, and the rows within
the watermark. Tables hold the rest, partitioned so that a micro-batch reads only the partitions it touches. Watermarks
never drop rows here; they only determine whether a row is handled by the state store or by the tables.

All writes are idempotent. Restarting a job with the same arguments and paths resumes it without loss or duplicates.
"""
