"""Jobs and reports on oven temperature readings."""
