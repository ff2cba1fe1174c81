"""Reusable DataFrame operators: joins, grouped measures, team dimension, storage."""
