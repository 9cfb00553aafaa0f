"""Medallion layers: bronze (raw), silver (cleaned) and gold (aggregated metrics)."""
