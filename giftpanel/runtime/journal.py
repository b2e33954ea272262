"""An append-only log of versioned JSON files, where the highest version is the current state."""

import json
from bisect import bisect_left

from giftpanel.errors import ConcurrentRunError
from giftpanel.runtime.paths import SharedPath


class Journal:
    """Durable state with atomic updates and optimistic concurrency control.

    Entries are append-only and numbered sequentially. If two writers start from the same version,
    one succeeds and the other gets a :class:`ConcurrentRunError`.
    """

    def __init__(self, directory: SharedPath):
        self._folder = directory
        self._seen: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its entry, or ``(0, {})`` if the journal is empty."""
        version = self._highest_number(self._seen[0])
        if version != self._seen[0]:
            self._seen = (
                version,
                json.loads(
                    (self._folder / _format_entry_file_name(version)).read_text()
                ),
            )
        return self._seen

    def add(self, entry: dict, after: int) -> int:
        """Append ``entry`` as version ``after + 1`` and return that version."""
        try:
            self._folder.add_file(_format_entry_file_name(after + 1), json.dumps(entry))
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"another run has written to {self._folder}"
            ) from error
        self._seen = (after + 1, entry)
        return after + 1

    def _highest_number(self, known_version: int) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not (self._folder / _format_entry_file_name(version)).exists()

        stride = 1
        while not is_missing(known_version + stride):
            known_version = known_version + stride
            stride = stride * 2
        return known_version + bisect_left(
            range(known_version + 1, known_version + stride), True, key=is_missing
        )


def _format_entry_file_name(version: int) -> str:
    return f"{version:010d}.json"
