"""Warehouse tables maintained incrementally by Structured Streaming.

Events can arrive weeks late and none may be dropped, so state cannot be evicted by a watermark.
The jobs therefore keep state in warehouse tables partitioned by day, and each micro-batch reads
and rewrites only the affected days. Results do not depend on batch boundaries or arrival order.
"""
