"""roadgauge: road-camera traffic analytics on Apache Spark.

Turns camera pages, image downloads, detector boxes, device CSV logs and the
observation topic into vehicle counts, congestion grades, windowed sequences
and next-grade forecasts, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
