"""Data sources and sinks: tables, text dumps and date-partitioned stores."""
