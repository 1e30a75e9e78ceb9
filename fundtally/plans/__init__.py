"""Ready-made queries. Each takes a session and the location of a store and returns a DataFrame.

Queries that write something take its destination as an optional argument. Without one they
write to a new folder in the cluster's shared scratch space.
"""
