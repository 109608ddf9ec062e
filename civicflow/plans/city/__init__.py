"""Reports that combine several feeds for the city dashboard."""
