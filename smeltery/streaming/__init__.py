"""Structured Streaming versions of the batch jobs. They apply the same rules and produce the same final results.

Each job function starts a query and returns it. Without ``every`` the query processes all available data
and stops, which suits scheduled runs; with a trigger interval such as ``"1 minute"`` it keeps running.
"""
