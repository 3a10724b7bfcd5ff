"""Reports, audits and clean-up jobs over infrastructure data, built on Spark."""

__version__ = "0.1.0"
