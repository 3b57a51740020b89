"""Streaming versions of the passenger jobs.

Each job reads its table as a file stream, processes all available input, and returns its stored
result. When rerun with the same ``output_dir``, after a crash or on a schedule, it resumes from
its checkpoint with exactly-once semantics.
"""
