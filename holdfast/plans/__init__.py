"""Batch jobs. Each takes a SparkSession and `Settings`, reads its inputs and writes its results under `output_dir`."""
