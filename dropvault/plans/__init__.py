"""End-to-end jobs that process a load through multiple warehouse layers."""
