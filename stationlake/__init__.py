"""Extract, land, audit and analyse the readings of an air-quality network with Spark."""

__version__ = "0.1.0"
