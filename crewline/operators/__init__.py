"""General table operators: column shaping, version reduction and null-safe joins.

None of them knows about airlines; the roster stages in ``crewline.plans`` compose them.
"""
