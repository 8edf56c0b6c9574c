"""Streaming jobs. Each processes all available input in micro-batches and then stops.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and processes new files.
No watermark is set: captures arrive a day late and feeds weeks late, and none may be dropped.
"""
