"""A sequential test for lasting changes of a measured value (two-sided CUSUM; Page, Biometrika 41, 1954)."""

from __future__ import annotations

import statistics
from dataclasses import dataclass, field


@dataclass
class ChangeDetector:
    """What must be remembered of a series of values to tell when it changes for good.

    The first ``learned`` values give the mean and deviation.  Later ones add up
    how far they lie above or below it, in deviations and at most ``most`` each,
    less an allowance.  A sum above ``limit`` is an alarm, and all is learned anew.
    """

    gathered: list[float] = field(default_factory=list)
    mean: float = 0.0
    deviation: float = 0.0
    up: float = 0.0
    down: float = 0.0
    learned: int = 50
    most: float = 3.0
    allowance: float = 0.5
    limit: float = 20.0

    def alarm(self, x: float) -> bool:
        """Take the next value; true if it raises an alarm."""
        if len(self.gathered) < self.learned:
            self.gathered.append(x)
            if len(self.gathered) == self.learned:
                self.mean, self.deviation = statistics.fmean(self.gathered), statistics.stdev(self.gathered)
            return False
        away = x - self.mean
        z = away / self.deviation if self.deviation else away * float("inf") if away else 0.0
        z = max(-self.most, min(self.most, z))
        self.up, self.down = max(0.0, self.up + z - self.allowance), max(0.0, self.down - z - self.allowance)
        if max(self.up, self.down) <= self.limit:
            return False
        self.gathered, self.up, self.down = [], 0.0, 0.0
        return True
