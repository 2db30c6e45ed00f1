"""Runnable jobs and the report layout that compose the operators."""
