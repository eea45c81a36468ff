"""Structured Streaming jobs whose results are unaffected by late, duplicate or out-of-order delivery."""
