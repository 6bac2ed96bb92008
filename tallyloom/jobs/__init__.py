"""End-to-end jobs. Each takes a SparkSession, input paths, an output directory and options.

A job writes its output tables to subdirectories of the output directory and returns them.
"""
