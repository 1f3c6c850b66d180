"""Structured Streaming jobs that keep stored tables up to date.

Requests can arrive days late or more than once, and none may be lost. The streams therefore set no
watermark, and results are independent of arrival order and batch size. Every stream writes to a
`Store` and can be stopped and restarted at any point.
"""
