"""Data-quality checks of exported files, topics and warehouse tables."""
