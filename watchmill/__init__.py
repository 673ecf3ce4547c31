"""Log, catalogue and viewing analytics for a video-on-demand service, on Apache Spark."""

__version__ = "0.1.0"
