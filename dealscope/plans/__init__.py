"""Runnable jobs: each reads the tables of a data folder, runs one operator with
its default parameters and returns (and, for sinks, stores) the result."""
