"""Streaming jobs that keep metrics, state tables and alerts up to date."""
