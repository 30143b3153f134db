"""Composed jobs: the warehouse model, quality suites, loads and runnable jobs."""
