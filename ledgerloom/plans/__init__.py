"""Batch pipelines, organised by domain.

Each package contains DataFrame transformations, jobs that read and write folders, and a ``queries`` module whose
functions take ``(spark, folder)`` and run them on the tables in one data folder.
"""
