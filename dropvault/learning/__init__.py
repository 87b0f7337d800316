"""Machine learning models built on historical warehouse data. Each is trained and applied in one Spark job."""
