"""Turn application logs into trusted metrics with Spark."""

__version__ = "0.1.0"
