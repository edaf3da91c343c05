"""Readers and writers: tables, record files, feature bags, date-partitioned directories, models and state."""
