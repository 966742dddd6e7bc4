"""rivulet: event analytics on Spark.

User-activity, order, payment and device-telemetry events flow from a keyed raw log through validation into
bronze, silver and gold tables, with batch analytics and Structured Streaming jobs on top. Every operator is a
plain DataFrame transformation, so Catalyst plans the work and the same code serves batch and streaming input
wherever Spark allows.
"""

__all__ = ["tables", "session"]
