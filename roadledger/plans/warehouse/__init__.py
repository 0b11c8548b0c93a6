"""Warehouse tables built from the raw records: typed, merged, versioned, summarised and exported."""
