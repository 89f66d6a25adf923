"""Exceptions that abort an ingest run."""


class IngestError(Exception):
    """Base class for ingest errors."""


class BatchIdError(IngestError, ValueError):
    """The batch id isn't a 64-bit integer."""


class MissingColumnsError(IngestError, ValueError):
    """A table is missing required columns."""


class InvalidNumberError(IngestError):
    """A manually entered coordinate isn't numeric."""


class NoValidRowsError(IngestError):
    """No fetched row has both a coordinate and all required values."""


class CoordinatesError(IngestError):
    """A row has coordinates, but no level has both a longitude and a latitude."""


class DuplicateKeyError(IngestError):
    """A batch contains a duplicate key, which would make the upsert ambiguous."""


class ConcurrentWriteError(IngestError):
    """Another job modified a table while this job was writing to it."""
