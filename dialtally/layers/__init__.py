"""Medallion layers: raw files (bronze), validated and joined tables (silver), and reporting aggregates (gold)."""
