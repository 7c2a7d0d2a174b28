"""Exceptions that require manual intervention. Invalid input files are quarantined and do not raise."""


class LevybookError(Exception):
    """Base class for all levybook exceptions."""


class ConfigurationError(LevybookError):
    """The report configuration or a Spark setting is missing or inconsistent."""


class NoStatementsError(LevybookError):
    """The inbox contains no statements eligible for a report."""


class StorageError(LevybookError):
    """A stored table is missing, or a write conflicted with a concurrent writer."""
