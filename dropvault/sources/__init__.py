"""Data sources and storage: CSV drops, archives and warehouse tables."""
