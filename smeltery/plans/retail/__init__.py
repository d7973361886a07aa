"""Medallion pipeline for retail transactions: Bronze (raw), Silver (cleaned) and Gold (segmented)."""
