"""Job results: output tables, parameters, metrics and per-step timings."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class Report:
    """A job's output. The main table is always ``tables["result"]``."""

    figures: dict[str, float | str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)

    @property
    def result(self) -> DataFrame:
        return self.tables["result"]

    @contextmanager
    def timed(self, step: str) -> Iterator[None]:
        """Record the block's elapsed time. Spark is lazy, so the block must trigger an action."""
        start = time.perf_counter()
        yield
        self.seconds[step] = time.perf_counter() - start

    def lines(self, output: str | None = None) -> Iterator[str]:
        """Yield the report as text. If ``output`` is set, write tables there as Parquet instead."""
        for name, value in self.figures.items():
            yield f"{name}: {value}"
        for name, df in self.tables.items():
            if output:
                df.write.parquet(f"{output}/{name}")
                yield f"{name}: written to {output}/{name}"
                continue
            yield f"{name}:"
            for row in df.toLocalIterator():
                yield "  " + ", ".join(
                    f"{key}={value!r}" for key, value in row.asDict().items()
                )
        for step, seconds in self.seconds.items():
            yield f"time of {step}: {seconds:.3f} s"
