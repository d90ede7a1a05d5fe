"""End-to-end jobs that read from input locations and write to an output directory.

Each job writes its tables under ``output`` and returns the main one. Auxiliary tables such as skipped lines are written
first, and every table is updated atomically, so an interrupted job can safely be rerun.
"""
