"""Save modes shared by both cache backends, named as in DataFrameWriter.mode."""

APPEND = "append"
OVERWRITE = "overwrite"
ERROR_IF_EXISTS = "errorifexists"
IGNORE = "ignore"
MODES = (APPEND, OVERWRITE, ERROR_IF_EXISTS, IGNORE)


class AlreadyCached(RuntimeError):
    """A write with mode errorifexists found the key present."""


def normalize(mode: str) -> str:
    m = mode.lower()
    if m in ("error", "default"):
        return ERROR_IF_EXISTS
    if m not in MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(MODES)}")
    return m
