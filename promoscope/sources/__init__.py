"""Reading raw feeds and warehouse tables, and writing tables."""
