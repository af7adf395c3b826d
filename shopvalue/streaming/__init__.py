"""Structured Streaming refreshes over a landing folder of arrival files.

Each refresh processes whatever has arrived since the last one and stops; progress
and state live in a checkpoint folder, output is committed per micro-batch.
"""
