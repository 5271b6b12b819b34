"""Streaming queries that update tables incrementally. Results do not depend on arrival order or batch boundaries.

Each ``start_`` function takes streaming DataFrames and a workspace, which holds the checkpoint and the
output. Restarting a query in the same workspace resumes it. Without ``every``, a query processes the
available data and stops; with a trigger interval such as ``"1 minute"``, it runs until it is stopped.
"""
