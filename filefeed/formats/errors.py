"""The exception raised by all format helpers for invalid payloads."""


class InvalidPayloadError(ValueError):
    """Raised for a corrupt or unsafe payload. The message is stored in the ``error`` column."""
