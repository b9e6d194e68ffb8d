"""Exceptions raised by cardlake jobs."""


class CardlakeError(Exception):
    """Base class for all errors raised by this library."""


class HeaderError(CardlakeError):
    """A CSV folder lacks a required column, or its files have different headers."""


class EmptyInputError(CardlakeError):
    """Raised when an input has no rows, since loading it would overwrite a valid table with an empty one."""


class RowCountError(CardlakeError):
    """Raised when a step that must preserve the row count adds or drops rows."""


class StageError(CardlakeError):
    """Raised when a stage of a full pipeline run fails. Later stages are not started."""

    def __init__(self, stage: str):
        super().__init__(f"stage '{stage}' failed; no later stage was started")
        self.stage = stage
