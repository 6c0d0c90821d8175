"""The city bounding box and its spatial grid.

Coordinates are converted to (x, y) offsets in integer microdegrees from the south-west corner. All
later arithmetic is exact, so a point on a cell boundary is assigned to the same cell in every job.
Sums and products use doubles, which represent these integers exactly and avoid ANSI mode overflow
checks for every route cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache

MICRODEGREES = 1e6
_MAX_INT = 2**31 - 1
# Up to this many microdegrees, products of two lengths stay exact in a double.
_MAX_SPAN = 30_000_000


def _to_microdegrees(degrees: float) -> int:
    return math.floor(degrees * MICRODEGREES + 0.5)


@cache
def _min_degrees(units: int) -> float:
    """Find the smallest double that `_to_microdegrees` rounds to `units`, using bisection."""
    low = (units - 1) / MICRODEGREES
    high = units / MICRODEGREES
    while low < (mid := (low + high) / 2) < high:
        if _to_microdegrees(mid) >= units:
            high = mid
        else:
            low = mid
    return high


def _in_range(degrees: str, low: float, high: float) -> str:
    """Build a range predicate that can be pushed down to Parquet. NaN fails the upper bound."""
    lower = _min_degrees(_to_microdegrees(low))
    upper = _min_degrees(_to_microdegrees(high))
    return f"({degrees} >= {lower!r}D AND {degrees} < {upper!r}D)"


def _offset(degrees: str, low: float, high: float) -> str:
    offset = f"floor({degrees} * {MICRODEGREES!r}D + 0.5D) - ({_to_microdegrees(low)}D)"
    return f"IF({_in_range(degrees, low, high)}, int({offset}), NULL)"


@dataclass(frozen=True)
class Grid:
    """A bounding box in degrees, tiled by cells and by coarser districts sized in microdegrees.

    The box and every tile include their west and south edges only. Tile IDs are in row-major order
    from the south-west corner. The defaults cover New York with cells of about 105 m by 140 m.
    """

    west: float = -74.25
    south: float = 40.5
    east: float = -73.7
    north: float = 40.95
    cell_size: int = 1250
    district_size: int = 10_000
    metres_per_x: float = 0.0843
    metres_per_y: float = 0.1112

    def __post_init__(self) -> None:
        if not (
            -180 <= self.west < self.east <= 180
            and -90 <= self.south < self.north <= 90
        ):
            raise ValueError(
                "the bounds must be degrees with west < east and south < north"
            )
        for size in (self.cell_size, self.district_size):
            if not isinstance(size, int) or size < 1:
                raise ValueError(
                    "cell and district sizes must be whole positive microdegrees"
                )
        if max(self.width, self.height, self.cell_size, self.district_size) > _MAX_SPAN:
            raise ValueError(
                f"the box and its tiles may span at most {_MAX_SPAN} microdegrees"
            )
        if not 0 < self.cells <= _MAX_INT:
            raise ValueError(
                f"a grid of {self.cells} cells cannot be numbered with 32 bits"
            )
        if not (self.metres_per_x > 0 and self.metres_per_y > 0):
            raise ValueError("the metres per microdegree must be positive")

    @property
    def width(self) -> int:
        return _to_microdegrees(self.east) - _to_microdegrees(self.west)

    @property
    def height(self) -> int:
        return _to_microdegrees(self.north) - _to_microdegrees(self.south)

    @property
    def columns(self) -> int:
        return self.tiles_across(self.cell_size)

    @property
    def rows(self) -> int:
        return self.tiles_up(self.cell_size)

    @property
    def cells(self) -> int:
        return self.columns * self.rows

    @property
    def districts(self) -> int:
        return self.tiles_across(self.district_size) * self.tiles_up(self.district_size)

    def tiles_across(self, size: int) -> int:
        """Return the number of tiles of `size` in one row."""
        return math.ceil(self.width / size)

    def tiles_up(self, size: int) -> int:
        """Return the number of tiles of `size` in one column."""
        return math.ceil(self.height / size)

    def contains(self, lon: str, lat: str) -> str:
        """Return a SQL bounding box predicate; never true for null, NaN or infinite values."""
        lon_ok = _in_range(lon, self.west, self.east)
        lat_ok = _in_range(lat, self.south, self.north)
        return f"({lon_ok} AND {lat_ok})"

    def x(self, lon: str) -> str:
        """Return SQL for the microdegree offset from the west edge, null if out of bounds."""
        return _offset(lon, self.west, self.east)

    def y(self, lat: str) -> str:
        """Return SQL for the microdegree offset from the south edge, null if out of bounds."""
        return _offset(lat, self.south, self.north)

    def tile(self, x: str, y: str, size: int) -> str:
        """Return SQL for the ID of the tile of `size` that contains a point."""
        return (
            f"int((({y}) div {size}) * {self.tiles_across(size)}D + ({x}) div {size})"
        )

    def cell(self, x: str, y: str) -> str:
        """Return SQL for the cell ID of a point."""
        return self.tile(x, y, self.cell_size)

    def district(self, x: str, y: str) -> str:
        """Return SQL for the district ID of a point."""
        return self.tile(x, y, self.district_size)

    def cell_at(self, lon: str, lat: str) -> str:
        """Return SQL for the cell ID at a longitude and latitude, null if out of bounds."""
        return self.cell(self.x(lon), self.y(lat))

    def center_lon(self, cell: str) -> str:
        """Return SQL for the longitude of a cell's centre."""
        return self._center(self.west, f"{cell} % {self.columns}")

    def center_lat(self, cell: str) -> str:
        """Return SQL for the latitude of a cell's centre."""
        return self._center(self.south, f"{cell} div {self.columns}")

    def metres(self, dx: str, dy: str) -> str:
        """Return SQL for the length in metres of a displacement given in microdegrees."""
        east = f"(({dx}) * {self.metres_per_x!r}D)"
        north = f"(({dy}) * {self.metres_per_y!r}D)"
        return f"sqrt({east} * {east} + {north} * {north})"

    def _center(self, origin: float, index: str) -> str:
        return f"({origin!r}D + ({index} + 0.5D) * {self.cell_size / MICRODEGREES!r}D)"


CITY = Grid()
