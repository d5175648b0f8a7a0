"""revdesk: revenue reporting for a desk running many publishing accounts, on Spark."""

__version__ = "0.1.0"
