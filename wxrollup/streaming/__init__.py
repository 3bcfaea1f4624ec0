"""Structured Streaming jobs over arriving replies and landed files.

Every job keeps its progress and state in a checkpoint folder and runs with
``trigger(availableNow=True)``: it processes what has arrived, stops when
caught up, and a later run with the same checkpoint resumes where the last
one stopped. Results are written with idempotent writes (a batch that is
replayed after a failure rewrites the same output), so a restart neither
loses nor repeats rows.
"""
