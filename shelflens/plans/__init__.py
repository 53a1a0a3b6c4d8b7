"""The standard jobs, from CSV files to published outputs.

Each module provides ``run`` for CSV paths, ``main`` for the command line, and a function named after the job
that runs it on the deliveries archived in a data directory.
"""
