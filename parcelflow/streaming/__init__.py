"""Structured Streaming forms of the incremental crawl steps.

Captures and traffic events arrive as files; each job here reads them with ``readStream``
and a declared schema, keeps whatever it must remember (URLs already emitted, links waiting
for their detail page) in checkpointed state, and appends to a file sink, so a stop and
restart from the checkpoint neither repeats nor loses output.
"""
