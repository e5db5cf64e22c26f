"""DataFrame-in, DataFrame-out analytics over the star schema.

Every operator is lazy: it only builds a plan for Catalyst. Heavy work is
always an aggregation with map-side partial aggregation before any join, so a
hot place or diner never lands whole in one task.
"""
