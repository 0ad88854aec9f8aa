"""Structured Streaming jobs that incrementally update stored tables as events arrive.

Events can arrive over a year late and must not be dropped, so no job uses a watermark. Results are
independent of arrival order, batch size and the number of restarts.
"""
