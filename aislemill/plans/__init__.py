"""Jobs and reports. Each is a function that takes a SparkSession and the input data directory.

Jobs that write output also take ``target``, the output directory. If it is omitted, they write to
a new location under the shared directory.
"""
