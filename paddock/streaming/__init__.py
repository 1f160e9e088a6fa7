"""Structured Streaming jobs over event files as they land.

Event files arrive in a landing folder as Parquet files of raw lines
(file_name, line_no, file_time, line); a source file's lines always arrive together.
Every job keeps its progress and state in a checkpoint folder, so a stopped job resumes
after its last committed micro-batch without losing or repeating lines.
"""
