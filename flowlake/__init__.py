"""Network-flow ingestion, cleaning and intrusion-detection jobs on Apache Spark."""

__version__ = "0.1.0"
