"""Structured Streaming jobs over the payment log and snapshot extracts.

Every job reads a folder that files arrive in, keeps its progress in a
checkpoint folder, and can be stopped and restarted at any point without
losing or double-counting data.
"""
