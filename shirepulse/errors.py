"""Exceptions that callers can handle."""


class ShirepulseError(Exception):
    """Base class for the library's exceptions."""


class UnknownDatasetError(ShirepulseError):
    """The dataset name does not resolve to exactly one id in the registry."""


class UnknownMeasureError(ShirepulseError):
    """The measure is not in the catalog."""


class SnapshotError(ShirepulseError):
    """A snapshot is missing, incomplete or malformed."""
