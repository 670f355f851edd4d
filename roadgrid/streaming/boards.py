"""Stored tables with one current row per key, kept up to date by a stream.

A board holds what a running result says now, not everything it ever said: a
micro-batch rewrites only the parts of the table that its rows fall in. So
storage grows with the number of keys, not with the number of micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadgrid.grid import DEFAULT_GRID, Grid
from roadgrid.operators.metrics import MEAN_COLUMNS, lane_counts, zone_means
from roadgrid.operators.records import RECORD_KEY
from roadgrid.operators.windows import SLIDING_5S_BY_1S, TimeWindows
from roadgrid.plans.observations import emission_events, position_events
from roadgrid.plans.vehicles import OBSERVATION, first_of_each_side, latest_sighting, observation_sides, sightings
from roadgrid.sources.saved import file_system
from roadgrid.streaming.arrivals import first_arrivals

VERSION, PART = "_version", "_part"


def hashed_part(*keys: str, parts: int = 64) -> Column:
    """Spread keys evenly over a fixed number of parts."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


def time_part(ts: str, seconds: int = 3600) -> Column:
    """One part for each stretch of time, so that new rows leave older parts alone."""
    return F.floor(F.unix_seconds(ts) / seconds)


@dataclass
class Board:
    """A Parquet table below ``path`` with one row per ``keys``, changed by :meth:`write`.

    ``fold`` holds aggregates that make one row of a key's stored row and its
    new ones, named like the columns they fold. They must not mind a row that
    comes twice, as a micro-batch can run again after a crash. ``_version``,
    larger in newer rows, lets them tell new from old. ``part`` is computed
    from the keys and says which part of the table a row is in.

    Each write puts the parts it changes into a new folder, then publishes a
    list of all parts under the next version number; readers follow the newest
    list. Replaced parts are removed one write later, if this object wrote
    them, so a reader can finish. One board has one writer at a time.
    """

    path: str
    keys: Sequence[str]
    fold: Sequence[Column]
    part: Column
    _own: set[str] = field(default_factory=set)
    _replaced: list[str] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.path = self.path.rstrip("/")

    def parts(self, spark: SparkSession) -> tuple[int, dict[int, str]]:
        """The newest version and the folder of each part; version 0 has none."""
        fs, folder = file_system(spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        newest = max((int(name) for name in names if name.isdigit()), default=0)
        if not newest:
            return 0, {}
        lines = spark.read.text(f"{self.path}/versions/{newest}").collect()
        return newest, {int(part): folder for part, folder in (line[0].split("\t") for line in lines)}

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        version, parts = self.parts(spark)
        if not version:
            raise ValueError(f"{self.path} holds no rows yet")
        return self._rows(spark, parts.values()).drop(VERSION)

    def _rows(self, spark: SparkSession, folders) -> DataFrame:
        return spark.read.parquet(*[f"{self.path}/rows/{folder}" for folder in folders])

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Fold the rows of ``df`` into the table."""
        spark = df.sparkSession
        version, parts = self.parts(spark)
        rows = df.withColumn(VERSION, F.lit(version + 1).cast("long")).persist()
        try:
            changed = [row[0] for row in rows.select(self.part.alias(PART)).distinct().collect()]
            if not changed:
                return
            stored = [parts[part] for part in changed if part in parts]
            both = rows.unionByName(self._rows(spark, stored)) if stored else rows
            folded = both.groupBy(*self.keys).agg(*self.fold, F.max(VERSION).alias(VERSION)).withColumn(PART, self.part)
            folder = uuid4().hex
            folded.repartition(PART).write.partitionBy(PART).parquet(f"{self.path}/rows/{folder}")
        finally:
            rows.unpersist()
        new = {part: f"{folder}/{PART}={part}" for part in changed}
        self._publish(spark, version + 1, parts | new)
        self._remove(spark, [f"rows/{f}" for f in stored] + [f"versions/{version}"])
        self._own |= {f"rows/{f}" for f in new.values()} | {f"versions/{version + 1}"}

    def _publish(self, spark: SparkSession, version: int, parts: dict[int, str]) -> None:
        fs, draft = file_system(spark, f"{self.path}/versions/draft-{uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray("\n".join(f"{part}\t{folder}" for part, folder in sorted(parts.items())).encode()))
        out.close()
        if not fs.rename(draft, file_system(spark, f"{self.path}/versions/{version}")[1]):
            raise RuntimeError(f"version {version} of {self.path} could not be published; is there another writer?")

    def _remove(self, spark: SparkSession, replaced: list[str]) -> None:
        for name in self._replaced:
            fs, path = file_system(spark, f"{self.path}/{name}")
            fs.delete(path, True)
        self._replaced = [name for name in replaced if name in self._own]
        self._own -= set(self._replaced)


def newest(*columns: str) -> list[Column]:
    """Aggregates by which a key's newer row replaces the stored one."""
    return [F.max_by(c, VERSION).alias(c) for c in columns]


def _start(rows: DataFrame, mode: str, board: Board, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint folder")
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(board.write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def window_board(path: str, keys: Sequence[str], values: Sequence[str]) -> Board:
    """The current result of every window, kept by the hour in which it begins."""
    bounds = ["window_start", "window_end"]
    return Board(path, [*keys, *bounds], newest(*values), time_part("window_start"))


def means_board(path: str) -> Board:
    """Current pollutant means per zone and window."""
    return window_board(path, ["zone"], MEAN_COLUMNS)


def counts_board(path: str) -> Board:
    """Current observation counts per lane, zone and window."""
    return window_board(path, ["lane", "zone"], ["count"])


def last_positions_board(path: str) -> Board:
    """The newest sighting of every vehicle; see :func:`~roadgrid.plans.vehicles.last_position_columns`."""
    return Board(path, ["vehicle_id"], latest_sighting(), hashed_part("vehicle_id"))


def observations_board(path: str) -> Board:
    """Both feeds by vehicle and second; see :func:`~roadgrid.plans.vehicles.observation_columns`."""
    return Board(path, OBSERVATION, first_of_each_side(), time_part("event_time", 600))


def start_current_means(
    records: DataFrame, checkpoint: str, result_path: str, windows: TimeWindows = SLIDING_5S_BY_1S, grid: Grid = DEFAULT_GRID,
    landed_copies: bool = True, trigger: dict | None = None,
) -> StreamingQuery:
    """Running pollutant means of which each micro-batch stores only the windows that changed."""
    dedupe = landed_copies and (lambda rows: first_arrivals(rows, *RECORD_KEY))
    return _start(zone_means(emission_events(records, grid, dedupe=dedupe), windows), "update", means_board(result_path), checkpoint, trigger)


def start_current_counts(
    records: DataFrame, checkpoint: str, result_path: str, windows: TimeWindows = SLIDING_5S_BY_1S, grid: Grid = DEFAULT_GRID,
    landed_copies: bool = True, trigger: dict | None = None,
) -> StreamingQuery:
    """Running lane counts of which each micro-batch stores only the windows that changed."""
    dedupe = landed_copies and (lambda rows: first_arrivals(rows, *RECORD_KEY))
    return _start(lane_counts(position_events(records, grid, dedupe=dedupe), windows), "update", counts_board(result_path), checkpoint, trigger)


def start_last_positions(records: DataFrame, checkpoint: str, result_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a board of where each vehicle was last seen. The board is the only state, so late records cost nothing."""
    return _start(sightings(records), "append", last_positions_board(result_path), checkpoint, trigger)


def start_vehicle_observations(
    ems: DataFrame, fcd: DataFrame, checkpoint: str, result_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Join both feeds by vehicle and second as they come; the record that comes later completes the row."""
    return _start(observation_sides(ems, fcd), "append", observations_board(result_path), checkpoint, trigger)
