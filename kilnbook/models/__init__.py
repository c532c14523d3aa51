"""Models trained on the data as alternatives to the fixed rules."""
