"""Structured Streaming jobs that incrementally update results as files arrive.

Each job processes all available input, then writes and returns the result. When restarted with the same output
directory, it resumes from its checkpoint. Trial records can arrive months late and none may be dropped, so no job
sets a watermark.
"""
