"""Structured Streaming versions of the jobs, driven by incoming files.

Each takes an optional trigger interval ``every``, such as ``"5 minutes"``. Without one, it processes
the data that has arrived since its checkpoint and stops. Watermarks are not used, because rows can
arrive years late and must not be dropped. Every sink is idempotent, so a retried batch counts once.
"""
