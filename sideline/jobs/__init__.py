"""Jobs that write their results to storage.

Each publishes atomically to a :class:`~sideline.sources.versions.VersionedFolder`, so it can be
stopped and rerun at any point without exposing partial output to readers.
"""
