"""Streaming jobs. Each job stores all its state in one folder and resumes from it on restart."""
