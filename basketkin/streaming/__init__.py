"""Structured Streaming jobs that incrementally update tables as lines arrive.

No job sets a watermark: point-of-sale lines can arrive days or weeks late and must all be counted.
"""
