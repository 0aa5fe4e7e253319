"""Operators that prepare text corpora for training language models.

The package's helpers run inside Python tasks, so its code travels with them.
"""

from __future__ import annotations

import sys

from folio.functions import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
