"""Jobs that process CSV deliveries from branch offices. The input table holds one whole file per row."""
