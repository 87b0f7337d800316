"""The Data Vault layer: insert-only hubs, links and satellites, and the tables derived from their history."""
