"""The planar map grid that observations are placed in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounding box of the simulated city, in planar metres: minX, maxX, minY, maxY.
MIN_X = -74.273621
MAX_X = 25447.74
MIN_Y = -1.68
MAX_Y = 36412.67


@dataclass(frozen=True)
class Grid:
    """A box cut into ``columns`` x ``rows`` equal cells.

    Cell ids run row by row: ``zone = yi * columns + xi``. Indexes truncate
    toward zero and are not clamped, so points on or beyond the upper edges,
    or more than one cell below the lower ones, get ids outside
    ``[0, columns * rows)``; that is the established numbering and is kept.
    """

    columns: int = 4
    rows: int = 4
    min_x: float = MIN_X
    max_x: float = MAX_X
    min_y: float = MIN_Y
    max_y: float = MAX_Y

    def __post_init__(self) -> None:
        if self.columns <= 0 or self.rows <= 0:
            raise ValueError("a grid needs a positive number of columns and rows")
        if not (self.max_x > self.min_x and self.max_y > self.min_y):
            raise ValueError("a grid box needs max > min on both axes")

    @property
    def cell_width(self) -> float:
        return (self.max_x - self.min_x) / self.columns

    @property
    def cell_height(self) -> float:
        return (self.max_y - self.min_y) / self.rows

    def cell(self, x: Column | str, y: Column | str) -> tuple[Column, Column]:
        """Column and row index of point (x, y) as int columns; null where a coordinate is null or not finite.

        The arithmetic is ``trunc((x - minX) / cellWidth)`` in double
        precision, in that order, with the cell size folded to one double
        constant. ``try_cast`` truncates toward zero and yields null instead
        of failing when a coordinate is too large for an int.
        """
        x = F.col(x) if isinstance(x, str) else x
        y = F.col(y) if isinstance(y, str) else y
        return (
            ((x - F.lit(self.min_x)) / F.lit(self.cell_width)).try_cast("int"),
            ((y - F.lit(self.min_y)) / F.lit(self.cell_height)).try_cast("int"),
        )

    def zone(self, x: Column | str, y: Column | str) -> Column:
        """Cell id of point (x, y) as an int column; null if an index is null.

        The two indexes are combined as longs so the sum cannot overflow.
        """
        xi, yi = self.cell(x, y)
        return (yi.cast("long") * F.lit(self.columns).cast("long") + xi.cast("long")).try_cast("int")


DEFAULT_GRID = Grid()
