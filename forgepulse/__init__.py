"""Analytics over the activity log of a code-hosting site, built on PySpark."""

__version__ = "0.2.0"
