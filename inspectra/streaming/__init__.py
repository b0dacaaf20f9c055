"""Structured Streaming jobs over an inspection feed.

A feed is a folder that receives Parquet files of inspection rows, in
record_date order.  Every job keeps its progress in a checkpoint folder, so a
stopped job resumes from its last committed batch and neither loses nor
repeats rows.
"""
