"""Graph algorithms implemented as joins and aggregations over an edge table.

Edges must have a non-null ``source`` and ``target``, and a positive ``weight`` where required.
Edges and nodes are never collected to the driver. Iterative algorithms checkpoint their state to
shared storage, which truncates lineage and makes them resilient to executor loss.
"""
