"""Structured Streaming jobs that keep tables up to date between nightly runs.

Rows are never dropped for being processed late, so totals and matches do not depend on arrival order, batch
boundaries or restarts. That rules out watermarks, and without them Spark's state store would hold the
full history on the executors. The jobs keep their state in Parquet tables on shared storage instead, where each
micro-batch looks up its own keys without shuffling the rest of the state.

Membership and product catalog data are loaded once per job instance. To pick up changes, stop and recreate the job.
"""
