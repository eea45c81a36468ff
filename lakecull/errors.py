"""Exceptions raised by lakecull jobs."""


class PurgeError(Exception):
    """Base class for all lakecull exceptions."""


class SchemaError(PurgeError):
    """A table or column is missing, or its type does not match the declared schema."""


class PlanError(PurgeError):
    """A plan references an unknown table, column or key set, or has a circular key set definition."""


class DestinationError(PurgeError):
    """A destination overlaps an input path, is already complete, or belongs to another run."""


class UploadError(PurgeError):
    """A key file is malformed CSV, so some of its keys would be dropped or parsed incorrectly."""


class UnreadableKeyError(PurgeError):
    """In strict mode, a selected row has a string key that cannot be parsed as a number."""


class UnfinishedErasureError(PurgeError):
    """No version references the erased rows any more, but an earlier run's ``folders`` may still contain them."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"the erasure is not finished until these folders are removed: {', '.join(folders)}"
        )
        self.folders = folders
