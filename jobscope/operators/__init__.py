"""DataFrame operators. Each takes and returns a DataFrame; a few run small Spark jobs to plan the rest.

``by`` names the grouping columns and defaults to the snapshot key
(keyword, search_time); ``by=()`` treats the whole input as one group.
"""
