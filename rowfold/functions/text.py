"""Normalization of user-entered text.

Trimming removes only leading and trailing spaces (U+0020), matching the source database; tabs and
non-breaking spaces are preserved. Case mapping covers all of Unicode.
"""


def trim_text(text: str) -> str:
    """Remove leading and trailing spaces."""
    return f"trim({text})"


def normalize_email(email: str) -> str:
    """Trim and lowercase an email address."""
    return f"lower({trim_text(email)})"


def normalize_status(status: str) -> str:
    """Trim and uppercase a status. Any status value is allowed."""
    return f"upper({trim_text(status)})"


def full_name(first_name: str, last_name: str) -> str:
    """Join the trimmed first and last names with a space, even if either is blank."""
    return f"concat_ws(' ', {trim_text(first_name)}, {trim_text(last_name)})"
