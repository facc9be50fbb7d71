"""Resumable streaming jobs that process lines and listings incrementally."""
