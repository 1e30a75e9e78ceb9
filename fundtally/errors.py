"""Exceptions raised by the library itself, as opposed to those raised by Spark."""


class FundtallyError(Exception):
    """Base class for the library's exceptions."""


class InvalidSettingsError(FundtallyError):
    """A job's settings are missing or conflicting. Nothing has been written."""


class SchemaMismatch(FundtallyError):
    """A table column is missing or has an unexpected type."""


class RejectedInputError(FundtallyError):
    """A job in strict mode encountered input that it would otherwise have quarantined."""


class MixedLayoutError(InvalidSettingsError):
    """A table's folder contains data in two layouts, so reading it would miss rows."""
