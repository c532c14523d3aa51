"""Jobs and reports on customers and their credit scores."""
