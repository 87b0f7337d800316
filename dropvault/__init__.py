"""Load monthly CSV drops into a Data Vault and a star schema with Apache Spark."""
