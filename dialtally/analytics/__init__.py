"""Rankings, trends and estimates that supplement the six management reports."""
