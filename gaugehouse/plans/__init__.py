"""Pipelines that orchestrate several jobs: scheduled runs, replays, backfills and always-on streaming."""
