"""Incremental versions of the monthly totals over a stream of payments."""
