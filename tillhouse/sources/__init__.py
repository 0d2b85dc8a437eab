"""Data lake readers and writers: input tables, landed CSV and JSON files, and CSV output."""
