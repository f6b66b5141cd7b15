"""Jobs: loads, reports and analytics over the landed feeds.

Every job takes a SparkSession and the landing folder that holds the feeds,
plus its own parameters, and returns a lazy DataFrame. Jobs that write tables
run the write and return the written table read back.
"""
