"""Structured Streaming jobs that keep the warehouse's live layer up to date.

Records can arrive months late or be future-dated, so no job uses a watermark: results are independent of arrival
order, batching and restarts. Each job takes streaming DataFrames and returns an unstarted writer. Set a trigger and
start it, or pass it to ``runner.run_available_now`` to process all available data and stop.
"""
