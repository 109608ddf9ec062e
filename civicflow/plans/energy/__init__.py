"""Reports on energy use by ward and meter."""
