"""Errors raised by the byline profile jobs."""

from __future__ import annotations


class BylinesError(Exception):
    """Base class of every error the library raises on purpose."""


class EmptySourceError(BylinesError):
    """The article source holds no rows at all."""


class ArticleSchemaError(BylinesError):
    """Required article columns are missing or have an unusable type.

    ``problems`` maps each bad canonical column name to a short explanation.
    """

    def __init__(self, problems: dict[str, str]):
        self.problems = dict(problems)
        detail = "; ".join(f"{name}: {why}" for name, why in self.problems.items())
        super().__init__(f"article schema is not usable ({detail})")


class UnknownMetricError(BylinesError, ValueError):
    """A caller asked for a profile metric that does not exist."""


class WorkDirError(BylinesError):
    """No shared folder is configured for intermediate tables and checkpoints."""


class KeyedWriteError(BylinesError):
    """Replacing a target with its merged rows failed; the rows are kept.

    ``staged_path`` holds the complete merged table, ready to be written to
    the target again.
    """

    def __init__(self, target: str | None, staged_path: str):
        self.target = target
        self.staged_path = staged_path
        super().__init__(f"writing {target or 'the target'} failed; the merged rows are kept at {staged_path}")


class StreamStateError(RuntimeError):
    """The table that a stream's previous batch left is missing."""

    def __init__(self, path: str, batch_id: int):
        super().__init__(f"the table of batch {batch_id} is missing under {path}")
        self.path = path
