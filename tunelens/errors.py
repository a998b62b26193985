"""Exception types that let schedulers and callers distinguish input failures."""


class InputError(ValueError):
    """The input data cannot be processed as requested."""


class MissingInputError(InputError):
    """An input path does not exist."""


class EmptyInputError(InputError):
    """A required input is empty."""


class MalformedInputError(InputError):
    """A job in strict mode found a malformed row that lenient mode would have quarantined."""


class LateInputError(InputError):
    """Input files arrived so far out of order that the stream's watermark dropped rows."""
