"""Models trained on the event log with Spark MLlib."""
