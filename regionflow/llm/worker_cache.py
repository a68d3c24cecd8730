"""What a Python worker keeps from one task for the next ones.

Workers live on while a job goes from one operator to another. What they keep
would add up, so a worker keeps one thing at a time: that of its last operator.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def kept(name: Hashable, make: Callable[[], Any]) -> Any:
    """What this worker keeps under ``name``, made if need be once everything else is let go."""
    if name not in _KEPT:
        _KEPT.clear()
        gc.collect()
        _KEPT[name] = make()
    return _KEPT[name]
