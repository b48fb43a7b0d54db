"""Table schemas, typed access, views, serving layouts and dataset growth."""
