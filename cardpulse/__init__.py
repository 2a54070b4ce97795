"""Financial health, savings capacity and risk analytics over card payments, on Apache Spark."""

__version__ = "0.1.0"
