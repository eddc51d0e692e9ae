"""Outputs: report printing and CSV export, topic folders, the partitioned event table."""
