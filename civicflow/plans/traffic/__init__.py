"""Reports on signals, gridlock and congestion."""
