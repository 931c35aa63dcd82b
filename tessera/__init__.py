"""tessera: Spark jobs for log histograms, stored-object line counts, file-arrival
streams, tabular classification and image-network training.

Every job is expressed with DataFrames, Spark SQL functions, Spark ML and
Structured Streaming; Python inside tasks is limited to small NumPy helpers
run through Arrow batches.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
