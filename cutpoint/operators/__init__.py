"""Composable DataFrame operators: joins, collapses, summaries, bunching, tests, models."""
