"""Jobs: each takes a SparkSession and a landing root and returns a DataFrame.

Jobs read the landed feeds under ``root``, compose operators and, where the
job publishes tables, write them under the session's warehouse and return
the stored result.
"""
