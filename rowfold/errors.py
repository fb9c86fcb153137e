"""Exceptions raised by rowfold jobs.

Their messages never include keys or values from the data, so they are safe to log.
"""

import re


class RowfoldError(Exception):
    """Base class for all rowfold exceptions."""


class SourceRuleError(RowfoldError, ValueError):
    """The source failed pre-migration validation. Uses the message of the first violated rule."""


class SchemaMismatchError(RowfoldError):
    """A table's columns do not match its declared schema."""


class GuardError(RowfoldError):
    """A guard check failed because a step did not have exactly the expected effect."""


class ConcurrentWriteError(RowfoldError):
    """Another writer modified the same folder concurrently."""


class JobStopped(RowfoldError):
    """A job was asked to stop before completion. Restart it to finish the remaining work."""


def sanitize_error_message(error: Exception) -> str:
    """Return an error message that is safe to log.

    Third-party messages may contain data, so only the exception type and Spark error code are kept.
    """
    if isinstance(error, RowfoldError):
        return str(error)
    code_match = re.search(r"(?:^|Exception: )\[([A-Z][A-Z_.]+)\]", str(error))
    return (
        f"{type(error).__name__} {code_match[1]}"
        if code_match
        else type(error).__name__
    )
