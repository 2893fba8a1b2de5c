"""Structured Streaming versions of the jobs.

Each function returns a ``DataStreamWriter``; the caller sets a trigger and starts it. Every
micro-batch publishes one version of the output folder, exactly once even across restarts.
Late-arriving rows are never dropped, so no watermarks are used.
"""
