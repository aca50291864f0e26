"""Long texts in parts, so that Python objects for their words exist for one part at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

SLICE_BYTES = 1 << 20


def slices(text: bytes, gap: re.Pattern[bytes], limit: int = SLICE_BYTES) -> Iterator[bytes]:
    """``text`` in parts of about ``limit`` bytes; each but the last ends behind a ``gap``."""
    at = 0
    while len(text) - at > limit and (found := gap.search(text, at + limit)):
        yield text[at:found.end()]
        at = found.end()
    yield text[at:]
