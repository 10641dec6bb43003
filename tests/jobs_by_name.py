"""The named jobs of the library, keyed by name, for tests that run many of them."""

from marketlake.plans.registry import JOBS

__all__ = ["JOBS"]
