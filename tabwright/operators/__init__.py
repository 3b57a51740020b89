"""General-purpose DataFrame operators: profiling, statistics, fitted transforms, splits and merges."""
