"""Exception types that callers can catch and handle individually."""


class SchemaError(ValueError):
    """Raised when a required column is missing or its type differs between two inputs."""


class SingleClassError(ValueError):
    """Raised when a job requires both business and consumer cards but a class is missing."""


class MissingInputError(FileNotFoundError):
    """Raised when an input table or model does not exist."""


class ChangedDeliveryError(ValueError):
    """Raised when payments already merged into a stored table were changed or removed at the source."""
