"""Streaming jobs that incrementally update their output as files arrive.

Each job stores its checkpoint alongside its output in ``out_dir``. When restarted with the same
directory, it resumes without losing or double-counting rows. No watermarks are used, so late data
is always included.
"""
