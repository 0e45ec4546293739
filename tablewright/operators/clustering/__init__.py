"""Deterministic Euclidean k-means with multiple restarts that fits many models in one pass.

MLlib's k-means does not accept initial centres, returns different clusters when the partitioning changes
and needs separate passes for every ``k`` and restart. This implementation first deduplicates the input into
weighted points and initialises each run from all of them with k-means||. Lloyd's iterations then run over
all points as DataFrame aggregations that update every run of every ``k`` or group at once, and the run with
the lowest inertia is selected.
"""
