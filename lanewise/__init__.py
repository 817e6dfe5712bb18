"""Road-traffic analytics on Spark: batch reports, streaming jobs and models of sensor readings."""

__version__ = "0.1.0"
