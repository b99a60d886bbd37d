"""Structured Streaming jobs: shard ingest, change-feed merge and prompt
serving. Each survives a stop and restart through its checkpoint folder and
writes its sinks idempotently per micro-batch id."""
