"""Exceptions raised by quotelake jobs."""


class LakeError(Exception):
    """Base class for all errors raised explicitly by the library."""


class KeyViolationError(LakeError):
    """Rows being written to a table contain a null or duplicate key."""


class ConcurrentWriteError(LakeError):
    """Another job modified the table during this write."""


class InvalidRequestError(LakeError, ValueError):
    """A request has no coin ids, a currency other than USD, or invalid pagination parameters."""


class MissingPayloadError(LakeError):
    """A logical date has no raw payload to load."""


class EmptyLoadError(LakeError):
    """Raw payloads were found, but they produced no silver rows."""


class InvalidSavedResponseError(LakeError):
    """A saved response file is missing or does not contain a JSON array."""
