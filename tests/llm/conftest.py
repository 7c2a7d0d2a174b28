"""Disable Hypothesis deadlines: property tests share the machine with Spark, so timings are unreliable."""

from hypothesis import settings

settings.register_profile("without deadline", deadline=None)
settings.load_profile("without deadline")
