"""Streaming jobs that incrementally update tables as files arrive.

Rows may arrive months late and must still be counted, so no stream uses a watermark. Instead, each
micro-batch is merged idempotently into warehouse tables and is safe to replay after a restart. The
final tables do not depend on arrival order or micro-batch boundaries.

By default a job processes the available data and exits, and the next run resumes from its
checkpoint. Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep it running.
"""
