"""Streaming jobs that process files as they arrive.

Archive rows can arrive years late and must never be dropped, so there are no watermarks. Jobs keep their state in
output tables instead of a state store, so it can grow without bound and skewed page keys are split as in a batch job.
Every write is tagged with its micro-batch ID, which makes replay after a restart idempotent.
"""
