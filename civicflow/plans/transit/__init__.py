"""Reports on buses and routes."""
