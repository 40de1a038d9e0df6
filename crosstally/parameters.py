"""Validation of job parameters."""


def validate_choice(name: str, value: str, *choices: str) -> None:
    """Raise ``ValueError`` for an unknown option, so a typo can't silently change what a job does."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")
