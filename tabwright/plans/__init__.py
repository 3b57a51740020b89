"""Prebuilt batch jobs for passenger survival prediction.

Every job takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame.
Jobs that also save results take ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``.
"""
