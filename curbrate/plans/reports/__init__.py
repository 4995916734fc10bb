"""Reports on running prices and demand prices."""
