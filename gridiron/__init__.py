"""Play-by-play analytics on Spark.

Loads season-partitioned play, participation, charting and team tables and
computes team and passer efficiency reports (expected points added, success
rate, splits by play type, down and charted condition, short-yardage
conversion, play-action leaderboard), data-quality checks, correction merges
and streaming refreshes. Every job is a DataFrame plan; nothing is collected
to the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
